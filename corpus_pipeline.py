"""From raw documents to tokens: a corpus pipeline in five stages.

Each stage takes the session, the documents that the stage before kept, and the folder with the
other tables. All but the last return documents with the columns that they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import byte_bpe
from caseflow.llm.decontamination import decontaminated
from caseflow.llm.line_dedup import without_repeated_lines
from caseflow.llm.ngram_join import similar_documents
from caseflow.llm.queries import table, tokenizer_ranks
from caseflow.llm.scratch import stored
from caseflow.llm.toxicity import train, with_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score below one half, by a model learnt from the labels."""
    model = train(docs, table(spark, folder, "labels"))
    return with_toxicity(docs, model, "toxicity_").where("toxicity_.score < 0.5").drop("toxicity_")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that repeat an earlier one, and their new lengths."""
    kept = without_repeated_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    repeats = similar_documents(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return decontaminated(docs, table(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with a check that they decode to its text."""
    tokens = byte_bpe.encoded(docs, tokenizer_ranks(docs))
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return tokens.select("doc_id", "lang", "source", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         same.alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; each result is stored and read by the next stage."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
