"""Removal of lines that repeat an earlier line of the corpus, exactly or nearly.

An exact set-similarity join on the five-word shingles of every line.
Shingles are ordered from rare to frequent, by counts over the whole corpus in hashed counters. Two
lines that reach the threshold share one of the rarest few of each, their lengths are close, and the
places of the shared shingle leave room for enough others; only such pairs are compared. Lines with
the same shingles are taken together first, and a line is compared with the earliest one that shares
a rare shingle before any others, so that a passage found everywhere costs one comparison a line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm import words
from caseflow.llm.ngram_join import COUNTERS, ngram_counters, rarity_classes
from caseflow.llm.scratch import ScratchTable, stored
from caseflow.llm.words import byte_table, list_column, mixed, shingles, slices

# Words of a line stand between spaces; any other white space belongs to them.
BLANKS = byte_table({32})


def word_codes(line: str) -> Column:
    """Codes of the words between spaces, A-Z in lower case."""
    return F.transform(F.array_remove(F.split(F.lower(line), " "), ""), lambda word: F.xxhash64(word))


def shingle_at(words: Column, place: Column, width: int) -> Column:
    return F.xxhash64(*(F.get(words, place + k if k else place) for k in range(width)))


def shingle_places(words: Column, width: int) -> Column:
    """Where the runs of ``width`` words begin; fewer words are one run, none give none."""
    return F.when(F.size(words) > 0, F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))).otherwise(
        F.array().cast("array<int>"))


def shingle_codes(line: str, width: int) -> Column:
    # A list of one list gives the words a name, so that they are worked out once for a line.
    return F.flatten(F.transform(F.array(word_codes(line)), lambda words: F.transform(
        shingle_places(words, width), lambda place: shingle_at(words, place, width))))


def text_lines(docs: DataFrame) -> DataFrame:
    """The lines that hold words, with their place in the text."""
    return (docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
            .where(F.trim("line") != ""))


def rarest_first(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the codes of every line in place, repeated ones last; return the size and a digest of each set.

    Lines with as many codes are the rows of one matrix, so that no line needs a step of its own.
    """
    counts = np.diff(bounds)
    sizes, digests = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.uint64)
    for count in np.unique(counts[counts > 0]):
        lines = np.flatnonzero(counts == count)
        places = bounds[lines][:, None] + np.arange(count)
        sets = np.sort(codes[places], axis=1)
        again = np.zeros(sets.shape, bool)
        again[:, 1:] = sets[:, 1:] == sets[:, :-1]
        sizes[lines] = count - again.sum(axis=1)
        digests[lines] = np.where(again, np.uint64(0), mixed(sets)).sum(axis=1)
        if again.any():
            sets[again] = np.iinfo(np.uint64).max
            sets.sort(axis=1)
        codes[places] = sets
    return sizes, digests


def ranked_lines(lines: DataFrame, width: int, percent: int) -> DataFrame:
    """Each line's number of shingles, a digest of their set, and the rarest few of them in order."""
    texts = lines.select("doc_id", "at", F.lower("line").alias("text"))
    classes = rarity_classes(ngram_counters(texts, width, BLANKS))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            codes, bounds = shingles(*words.word_codes(part.column("text"), BLANKS), width)
            # One number holds a shingle's class and its code, so that sorting numbers sorts by rarity.
            codes = classes[codes % COUNTERS] << np.uint64(56) | codes >> np.uint64(8)
            sizes, digests = rarest_first(codes, bounds)
            kept = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
            ends = np.cumsum(kept)
            rare = codes[np.arange(kept.sum()) + np.repeat(bounds[:-1] - ends + kept, kept)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("at"), pa.array(sizes.astype(np.int32)), pa.array(digests.view(np.int64)),
                 list_column(rare.view(np.int64), kept)], ["doc_id", "at", "n", "digest", "rare"])

    return texts.mapInArrow(rank, "doc_id long, at int, n int, digest long, rare array<long>").select(
        F.struct("doc_id", "at").alias("id"), "n", "digest", "rare")


def sets_of(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The shingle sets of the ``wanted`` lines (doc_id, at). Texts are joined whole, and split after it."""
    places = wanted.groupBy("doc_id").agg(F.collect_set("at").alias("places"))
    # A list of one list gives the lines a name, so that a text is split once.
    chosen = F.flatten(F.transform(F.array(F.split("text", "\n")), lambda lines: F.transform(
        "places", lambda at: F.struct(at.alias("at"), F.get(lines, at).alias("line")))))
    return (docs.select("doc_id", "text").join(places, "doc_id").select("doc_id", F.inline(chosen)).where(F.trim("line") != "")
            .select(F.struct("doc_id", "at").alias("id"), F.array_distinct(shingle_codes("line", width)).alias("codes")))


def repeated_lines(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Lines (doc_id, at) whose shingle set has a Jaccard similarity of ``percent`` % or more with
    an earlier line, in the order of doc_id and position. Lines without words repeat nothing.

    Every step is stored before the next one begins, and dropped when no later step reads it, so
    that the disk never holds the data of more than one step and what it reads.
    """
    ranked = ScratchTable(ranked_lines(text_lines(docs), width, percent))
    firsts = ScratchTable(ranked.rows.groupBy("digest", "n").agg(
        F.min("id").alias("first"), F.first("rare").alias("rare"), F.count("*").alias("held")))
    copies = ScratchTable(ranked.rows.select("id", "digest", "n").join(
        firsts.rows.where("held > 1").select("digest", "n", "first"), ["digest", "n"]).where("id <> first").select("id"))
    ranked.drop()

    # Most tokens stand in one line only. The others are found first, from the tokens alone.
    tokens = firsts.rows.select("first.doc_id", "first.at", "n", F.posexplode("rare").alias("place", "token"))
    shared = ScratchTable(tokens.groupBy("token").count().where("count > 1").select("token"))
    line, token = F.struct("doc_id", "at", "n", "place"), Window.partitionBy("token")
    members = ScratchTable(
        tokens.join(shared.rows, "token").select("token", line.alias("line"), F.min(line).over(token).alias("leader"))
        .select("token", F.struct("line.doc_id", "line.at").alias("id"), "line.n", "line.place",
                F.struct("leader.doc_id", "leader.at").alias("leader"), F.col("leader.n").alias("leader_n"),
                F.col("leader.place").alias("leader_place")))
    firsts.drop()
    shared.drop()
    sets = ScratchTable(sets_of(docs, members.rows.select("id.*").distinct(), width))

    def possible(m: str, other_place: str) -> Column:
        """Whether the lengths are close, and enough shingles follow the first shared one."""
        return F.expr(f"100 * least(n, {m}) >= {percent} * greatest(n, {m}) and "
                      f"{100 + percent} * least(n - place, {m} - {other_place}) >= {percent} * (n + {m})")

    def similar(pairs: DataFrame) -> DataFrame:
        """Those lines ``id`` of the pairs that reach the threshold with ``other``."""
        shared = F.size(F.array_intersect("codes", "other_codes"))
        total = F.size("codes") + F.size("other_codes")
        return (pairs.distinct().join(sets.rows, "id")
                .join(sets.rows.select(F.col("id").alias("other"), F.col("codes").alias("other_codes")), "other")
                .where((100 + percent) * shared >= percent * total).select("id").distinct())

    followers = members.rows.where("id <> leader")
    by_leader = ScratchTable(similar(followers.where(possible("leader_n", "leader_place")).select("id", F.col("leader").alias("other"))))
    others = members.rows.select("token", F.col("id").alias("other"), F.col("n").alias("m"), F.col("place").alias("other_place"))
    by_others = ScratchTable(similar(
        followers.join(by_leader.rows, "id", "left_anti").join(others, "token").where("other < id and other <> leader")
        .where(possible("m", "other_place")).select("id", "other")))
    members.drop()
    sets.drop()
    found = stored(copies.rows.unionByName(by_leader.rows).unionByName(by_others.rows).select("id.*").distinct())
    for table in (copies, by_leader, by_others):
        table.drop()
    return found


def without_repeated_lines(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs``, all columns kept, without lines that repeat an earlier one; n_removed is added.

    ``docs`` has a unique long doc_id and a text. A document of which nothing but blank lines would
    stay goes altogether. Null, empty and blank texts stay as they are, as do texts without doc_id.
    A column n_removed of ``docs`` is replaced.
    """
    # Stored, so that its size is known: a small table is sent to the texts instead of shuffling them.
    removed = stored(repeated_lines(docs, width, percent).groupBy("doc_id").agg(F.collect_list("at").alias("removed")))
    # The whole row is one column here, so that no name of ``docs`` can clash.
    rows = docs.select(F.col("doc_id"), F.struct("*").alias("row")).join(removed, "doc_id", "left")
    # A list of one list gives the lines a name, so that a text is split once.
    shorter = F.transform(F.array(F.split(F.col("row")["text"], "\n")), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed")), lambda i: F.get(lines, i)), "\n"))
    text = F.when(F.col("removed").isNull(), F.col("row")["text"]).otherwise(F.get(shorter, F.lit(0)))
    kept = rows.withColumn("text", text).where("removed is null or text rlike '[^ \\n]'")
    return kept.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "n_removed"),
                       F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).alias("n_removed"))
