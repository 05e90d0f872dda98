"""Groups of documents whose sets of word n-grams are similar.

Every set is a point: its n-grams are hashed into groups, and the counts per group are the
coordinates. The summed minima of two points bound the intersection of the sets, both for
single pairs and for the nodes of an R-tree. Only pairs that pass the bound are compared.

A tree over a whole corpus can't be cut into tasks without comparing all of them, so sets are
first brought together by shared rare n-grams: two sets that reach the threshold share one
among the rarest few of each. Within such a block each set is compared with the smallest
document first; only blocks that still hold different components go through the tree, each
set of documents once. So the
work for a group of near copies grows with its size, not with the square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.components import smallest_reachable
from caseflow.llm.count_tree import CountTree
from caseflow.llm.groups import sorted_groups
from caseflow.llm.scratch import stored
from caseflow.llm.words import SPACED, list_column, mixed, shingles, slices, word_codes

GROUPS = 256
COARSE_GROUPS = 32
COUNTERS = 1 << 16
CHUNK_SETS = 512


def ngram_counters(docs: DataFrame, width: int, table: np.ndarray = SPACED) -> np.ndarray:
    """How often n-grams occur in the whole corpus, summed up in COUNTERS hashed counters."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for part in slices(batches):
            codes, _ = shingles(*word_codes(part.column("text"), table), width)
            total += np.bincount((codes % COUNTERS).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    rows = (docs.select("text").mapInArrow(count, "counter long, n long")
            .groupBy("counter").agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(COUNTERS, np.int64)
    total[rows["counter"]] = rows["n"]
    return total


def rarity_classes(counters: np.ndarray) -> np.ndarray:
    """0 to 255 for each counter, higher the more frequent it is relative to the mean."""
    share = counters / max(counters.mean(), 1e-9)
    return np.minimum(np.log2(1 + share) * 16, 255).astype(np.uint64)


def set_profiles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: number of distinct n-grams, two digests of the set, its counts in GROUPS fine and
    COARSE_GROUPS coarse groups, and the rarest n-grams, of which two similar sets share at least one."""
    classes = rarity_classes(ngram_counters(docs, width))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            codes, bounds = shingles(*word_codes(part.column("text"), SPACED), width)
            sets = [np.unique(codes[a:b]) for a, b in zip(bounds, bounds[1:])]
            sizes = np.array([len(s) for s in sets], np.int64)
            digests = np.array([(s.sum(), mixed(s).sum()) for s in sets], np.uint64).astype(np.int64)
            counts = np.concatenate([np.bincount((s >> np.uint64(56)).astype(np.int64), minlength=GROUPS) for s in sets])
            coarse = counts.reshape(-1, GROUPS // COARSE_GROUPS).sum(axis=1)
            kept = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
            rare = [np.partition(classes[s % COUNTERS] << np.uint64(56) | s >> np.uint64(8), k - 1)[:k] if k else s
                    for s, k in zip(sets, kept)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes), pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                 list_column(counts.astype(np.int32), np.full(len(sets), GROUPS)),
                 list_column(coarse.astype(np.int32), np.full(len(sets), COARSE_GROUPS)),
                 list_column(np.concatenate(rare).astype(np.int64), kept)],
                ["doc_id", "n", "digest", "digest2", "counts", "coarse", "rare"])

    return docs.select("doc_id", "text").mapInArrow(
        profile, "doc_id long, n long, digest long, digest2 long, counts array<int>, coarse array<int>, rare array<long>")


def ngram_sets(docs: DataFrame, width: int) -> DataFrame:
    """The distinct n-gram codes of each document."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            codes, bounds = shingles(*word_codes(part.column("text"), SPACED), width)
            sets = [np.unique(codes[a:b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), list_column(np.concatenate(sets).astype(np.int64), [len(s) for s in sets])],
                ["doc_id", "grams"])
    return docs.select("doc_id", "text").mapInArrow(collect, "doc_id long, grams array<long>")


def linked_pairs(pairs: DataFrame, profiles: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) that reach the threshold: first by the bound, then by the sets."""
    a, b = (profiles.select(F.col("doc_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("coarse").alias(f"counts_{x}"))
            for x in "ab")
    bound = sum((F.least(F.get("counts_a", F.lit(i)), F.get("counts_b", F.lit(i))) for i in range(COARSE_GROUPS)), F.lit(0))
    reaches = lambda shared: F.lit(100 + percent) * shared >= percent * (F.col("n_a") + F.col("n_b"))
    possible = stored(pairs.join(a, "a").join(b, "b").where(reaches(bound)).select("a", "b", "n_a", "n_b"))
    wanted = possible.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(ngram_sets(docs.select("doc_id", "text").join(wanted, "doc_id"), width))
    return (possible.join(sets.select(F.col("doc_id").alias("a"), F.col("grams").alias("grams_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("grams").alias("grams_b")), "b")
            .where(reaches(F.size(F.array_intersect("grams_a", "grams_b")))).select("a", "b"))


def tree_pairs(blocks: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that an R-tree over each chunk of a block lets through."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in sorted_groups(batches, ["token", "chunk"]):
            ids, components, main = (table.column(x).to_numpy() for x in ("doc_id", "component", "main"))
            points = table.column("counts").combine_chunks().flatten().to_numpy().reshape(-1, GROUPS).astype(np.int64)
            found = [np.zeros((0, 2), np.int64)]
            for start, end in zip(bounds, bounds[1:]):
                tree = CountTree(points[start:end])
                for i in start + np.flatnonzero(~main[start:end]):
                    near = start + tree.search(points[i], percent)
                    near = near[components[near] != components[i]]
                    found.append(np.stack([np.maximum(ids[near], ids[i]), np.minimum(ids[near], ids[i])], axis=1))
            pairs = np.unique(np.concatenate(found), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
    return (blocks.repartition("token", "chunk").sortWithinPartitions("token", "chunk")
            .mapInArrow(search, "a long, b long").distinct())


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document the smallest doc_id that it reaches over links of similar n-gram sets.

    ``docs`` has a unique long ``doc_id`` and a ``text``; other columns are ignored. Words stand
    between white space, A-Z in lower case. Two documents link when the Jaccard similarity of
    their sets of ``width``-grams is at least ``percent`` %. A text of fewer words is one n-gram;
    null, empty and blank texts have none and link with nothing. Returns doc_id, n_shingles,
    component_id, and copy_of: the smallest document with exactly the same set.
    """
    profiles = stored(set_profiles(docs, width, percent))
    filled = profiles.where("n > 0")
    first = filled.groupBy("n", "digest", "digest2").agg(F.min("doc_id").alias("copy_of"))
    copies = stored(filled.join(first, ["n", "digest", "digest2"]).select("doc_id", "copy_of"))
    single = profiles.join(copies.where("doc_id = copy_of").select("doc_id"), "doc_id")

    tokens = single.select(F.explode("rare").alias("token"), "doc_id", "n")
    leaders = (tokens.groupBy("token").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
               .where("leader < last").select("token", "leader"))
    members = stored(tokens.join(leaders, "token"))
    to_leader = members.where("doc_id <> leader").select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct()
    links = stored(linked_pairs(to_leader, single, docs, width, percent))

    components = smallest_reachable(links)
    placed = (members.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    mixed_blocks = (placed.groupBy("token")
                    .agg(F.min("component").alias("main_component"), F.max("component").alias("other"),
                         F.count("*").alias("held"), F.bit_xor(F.xxhash64("doc_id")).alias("who"),
                         F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("who2"))
                    .where("main_component <> other")
                    .groupBy("main_component", "other", "held", "who", "who2").agg(F.min("token").alias("token"))
                    .select("token", "main_component", "held")
                    .withColumn("chunks", F.ceil(F.col("held") / CHUNK_SETS)))
    chunk = F.when(F.col("main"), F.array(F.pmod(F.xxhash64("doc_id"), "chunks"))).otherwise(
        F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
    rest = (placed.join(mixed_blocks, "token").withColumn("main", F.expr("component = main_component"))
            .select("token", "doc_id", "component", "main", F.explode(chunk).alias("chunk"))
            .join(single.select("doc_id", "counts"), "doc_id"))
    more = linked_pairs(tree_pairs(rest, percent), single, docs, width, percent)

    components = smallest_reachable(links.unionByName(more)).withColumnRenamed("node", "copy_of")
    return (profiles.select("doc_id", F.col("n").alias("n_shingles")).join(copies, "doc_id", "left")
            .join(components, "copy_of", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "copy_of", "doc_id").alias("component_id"),
                    F.coalesce("copy_of", "doc_id").alias("copy_of")))
