"""The corpus operators with production settings, each over the whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import byte_bpe, quality
from caseflow.llm.decontamination import contamination
from caseflow.llm.embedding_dedup import near_vectors
from caseflow.llm.hard_negatives import hard_negatives
from caseflow.llm.license_scan import license_notices
from caseflow.llm.line_dedup import without_repeated_lines
from caseflow.llm.ngram_join import similar_documents
from caseflow.llm.substring_dedup import repeated_passages
from caseflow.llm.token_alignment import file_bytes, token_links
from caseflow.llm.toxicity import train, with_toxicity
from caseflow.llm.url_filter import judged_pages


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_ranks(docs: DataFrame, folder: str | None = None) -> str:
    """The 50k byte-level vocabulary from a folder of tokenizer files, by default TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return byte_bpe.read_ranks(docs, f"{folder}/byte_bpe_50k.tiktoken" if ":" in folder
                               else f"file://{folder}/byte_bpe_50k.tiktoken")


def ngram_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with a Jaccard similarity of 85 % or more on sets of four-word shingles."""
    return similar_documents(table(spark, folder, "documents"), width=4, percent=85)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat ten or more words of a benchmark item, and which items these are."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "longest", "longest_start")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labels of four fifths of the ids."""
    docs = table(spark, folder, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    model = train(docs, table(spark, folder, "labels"), usable=fold != 0)
    found = with_toxicity(docs.select("doc_id", "text"), model)
    score = F.col("toxicity.score")
    return found.select("doc_id", (fold == 0).alias("held_out"), score.alias("score"),
                        (score >= 0.5).cast("int").alias("predicted"),
                        F.size("toxicity.starts").alias("n_passages"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as byte-level BPE tokens and decoded again, as counts and digests."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return byte_bpe.encoded(docs, tokenizer_ranks(docs)).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or states."""
    found = license_notices(table(spark, folder, "documents"))
    return (found.withColumn("base_labels", F.concat_ws(",", "base_labels"))
            .withColumn("labels", F.concat_ws(",", "labels")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep, by URL rules and the standing of their hosts."""
    return judged_pages(table(spark, folder, "pages"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with a cosine of 0.98 or more to others of their label, and the one to keep."""
    return near_vectors(table(spark, folder, "embeddings"), cosine=0.98)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines that repeat an earlier line by 80 % or more of its shingles."""
    return without_repeated_lines(table(spark, folder, "documents"))


def passage_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document holds too, also with small changes."""
    return repeated_passages(table(spark, folder, "documents"))


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary lie on every document.

    The vocabularies come from a folder of tokenizer files, by default TOKENIZER_DIR."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    root = tokenizers if ":" in tokenizers else f"file://{tokenizers}"
    return token_links(table(spark, folder, "documents"), file_bytes(spark, f"{root}/byte_bpe_50k.json"),
                       file_bytes(spark, f"{root}/piece_bpe_32k.model"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labels of three quarters of the ids."""
    docs = table(spark, folder, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    model = quality.train(docs, table(spark, folder, "labels"), usable=fold != 2)
    found = quality.with_quality(docs.select("doc_id", "text"), model)
    score = F.col("quality.score")
    return found.select("doc_id", (fold == 2).alias("held_out"), score.alias("score"),
                        (score >= 0.7).cast("int").alias("predicted"))


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector as anchor."""
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)
