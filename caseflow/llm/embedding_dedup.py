"""Near-duplicate embeddings through an inverted multi-index.

Each half of a unit vector has a codebook of its own; a pair of code words is a cell of the grid
that both span. Every vector lies in one cell. To find its neighbours it visits cells from the
nearest on, up to the distance that gives the target recall, and is compared exactly with all
vectors there. Codebooks and that distance are fitted on a bounded sample.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.components import smallest_reachable
from caseflow.llm.groups import sorted_groups
from caseflow.llm.scratch import stored
from caseflow.llm.words import list_column

SAMPLE_ROWS = 10_000
CODE_WORDS = 24
CHUNK_VECTORS = 1000


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of length 1 in double precision, shorter ones filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def squared_distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((rows ** 2).sum(1)[:, None] - 2 * rows @ centres.T + (centres ** 2).sum(1), 0)


class MultiIndex:
    def __init__(self, sample: np.ndarray, code_words: int = CODE_WORDS):
        self.half = sample.shape[1] // 2
        self.codebooks = [self._centres(part, code_words) for part in (sample[:, :self.half], sample[:, self.half:])]

    @staticmethod
    def _centres(rows: np.ndarray, k: int) -> np.ndarray:
        """A few rounds of k-means from evenly spread rows."""
        centres = np.unique(rows[np.linspace(0, len(rows) - 1, min(k, len(rows))).astype(int)], axis=0)
        for _ in range(8):
            near = squared_distances(rows, centres).argmin(axis=1)
            counts = np.bincount(near, minlength=len(centres))
            sums = np.zeros_like(centres)
            np.add.at(sums, near, rows)
            centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
        return np.unique(centres, axis=0)

    def bounds(self, rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each half the nearest code word, and the least squared distance to any point that
        is nearest to each code word: that to the planes between it and the others."""
        out = []
        for part, centres in zip((rows[:, :self.half], rows[:, self.half:]), self.codebooks):
            distances = squared_distances(part, centres)
            apart = np.sqrt(squared_distances(centres, centres)) + np.eye(len(centres))
            planes = (distances[:, :, None] - distances[:, None, :]) / (2 * apart)
            out.append((distances.argmin(axis=1), np.maximum(planes.max(axis=2), 0) ** 2))
        return out

    def stop_distance(self, sample: np.ndarray, cosine: float, recall: float) -> float:
        """How far the traversal must go to reach ``recall`` of neighbours just within the threshold,
        tried with random neighbours of the sample."""
        steps = np.random.default_rng(1).normal(size=sample.shape)
        steps -= (steps * sample).sum(1, keepdims=True) * sample
        steps /= np.linalg.norm(steps, axis=1, keepdims=True)
        (near1, _), (near2, _) = self.bounds(cosine * sample + np.sqrt(1 - cosine ** 2) * steps)
        (_, first), (_, second) = self.bounds(sample)
        rows = np.arange(len(sample))
        return float(np.quantile(first[rows, near1] + second[rows, near2], recall)) + 1e-9

    def visited(self, first: np.ndarray, second: np.ndarray, radius: float) -> list[tuple[int, int]]:
        """Multi-sequence traversal: cells by growing distance, up to a squared radius."""
        a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
        x, y = first[a].tolist(), second[b].tolist()
        queue, cells = [(x[0] + y[0], 0, 0)], []
        while queue and queue[0][0] <= radius:
            _, i, j = heapq.heappop(queue)
            cells.append((int(a[i]), int(b[j])))
            if i + 1 < len(x):
                heapq.heappush(queue, (x[i + 1] + y[j], i + 1, j))
            if i == 0 and j + 1 < len(y):
                heapq.heappush(queue, (x[0] + y[j + 1], 0, j + 1))
        return cells


def spanning_links(linked: np.ndarray, members: np.ndarray) -> np.ndarray:
    """For each row the smallest row that it reaches within this group. ``linked`` says which rows
    link with which of the ``members``, themselves rows."""
    reach = np.arange(len(linked))
    while True:
        passed = np.where(linked, reach[:, None], len(linked)).min(axis=0, initial=len(linked))
        now = reach.copy()
        now[members] = np.minimum(now[members], passed)
        now = np.minimum(now, np.where(linked, now[members], len(linked)).min(axis=1, initial=len(linked)))
        if (now == reach).all():
            return now
        reach = now


def near_vectors(vectors: DataFrame, cosine: float = 0.98, recall: float = 0.999) -> DataFrame:
    """Links between vectors of equal label whose cosine is at least ``cosine``.

    ``vectors`` has a unique long vec_id, an array ``embedding`` and an integer ``label``; other
    columns are ignored. Null labels, vectors of other lengths, and vectors that are null, empty,
    zero or hold null or non-finite values link with nothing. Returns vec_id, n_links (other
    vectors linked directly), component_id (smallest vec_id reachable) and kept (whether the
    vector is that one). Equal vectors are compared once and counted all. ``recall`` is the share of
    the links to find in the hardest case, at the threshold; closer ones are found more surely.
    """
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    usable = vectors.select("vec_id", "label", F.col("embedding").cast("array<float>").alias("embedding")).where(
        f"label is not null and embedding is not null and {finite} and exists(embedding, x -> x <> 0)")
    groups = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    copies = stored(usable.join(groups, ["label", "embedding"]))
    single = copies.where("vec_id = first").select(
        F.col("vec_id").alias("a"), "copies", F.col("label").cast("long").alias("label"), "embedding",
        F.size("embedding").cast("long").alias("width"))
    width = single.agg(F.max("width")).first()[0]
    if width is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = single.orderBy(F.xxhash64("a"), "a").limit(SAMPLE_ROWS).select("embedding").toArrow()
    sample = unit_rows(sample["embedding"].combine_chunks(), width)
    index = MultiIndex(sample)
    radius = index.stop_distance(sample[:2000], cosine, recall)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                (near1, first), (near2, second) = index.bounds(unit_rows(part.column("embedding"), width))
                cells = [index.visited(x, y, radius) for x, y in zip(first, second)]
                row = np.repeat(np.arange(len(cells)), [len(c) for c in cells])
                flat = np.array([cell for c in cells for cell in c], np.int64)
                home = (flat[:, 0] == near1[row]) & (flat[:, 1] == near2[row])
                yield pa.RecordBatch.from_arrays(
                    [*part.take(pa.array(row)).columns, pa.array(flat[:, 0] * CODE_WORDS + flat[:, 1]), pa.array(home)],
                    [*part.schema.names, "cell", "home"])

    cell = ["label", "width", "cell"]
    rows = single.mapInArrow(visit, "a long, copies long, label long, embedding array<float>, width long, cell long, home boolean")
    rows = stored(rows)
    sizes = rows.where("home").groupBy(*cell).agg(F.ceil(F.count("*") / CHUNK_VECTORS).alias("chunks"))
    rows = (rows.join(sizes, cell).withColumn("own", F.pmod(F.xxhash64("a"), "chunks"))
            .withColumn("chunk", F.explode(F.expr("sequence(0L, chunks - 1)")))
            .select(*cell, "chunk", "a", "copies", "embedding", F.expr("home and chunk = own").alias("member")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in sorted_groups(batches, [*cell, "chunk"]):
            ids, copies = table["a"].to_numpy(), table["copies"].to_numpy()
            units = unit_rows(table["embedding"].combine_chunks(), width)
            member = table["member"].to_numpy()
            for start, end in zip(bounds, bounds[1:]):
                members = np.flatnonzero(member[start:end])
                linked = units[start:end] @ units[start:end][members].T >= cosine
                linked[members, np.arange(len(members))] = False
                found = np.flatnonzero(linked.any(axis=1))
                reach = ids[start:end][spanning_links(linked, members)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[start:end]), pa.array(reach), pa.array(linked @ copies[start:end][members])],
                    ["a", "b", "n"]) if len(found) else pa.RecordBatch.from_arrays(
                    [pa.array([], pa.int64())] * 3, ["a", "b", "n"])

    links = stored(rows.repartition(*cell, "chunk").sortWithinPartitions(*cell, "chunk")
                   .mapInArrow(compare, "a long, b long, n long"))
    counts = links.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("others"))
    components = smallest_reachable(links.select("a", "b")).withColumnRenamed("node", "first")
    known = (copies.select("vec_id", "first", "copies").join(counts, "first", "left").join(components, "first", "left")
             .select("vec_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "first").alias("component_id")))
    return vectors.select("vec_id").join(known, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))
