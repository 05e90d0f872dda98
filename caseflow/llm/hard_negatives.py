"""Hard negatives: for an anchor and each of its nearest rows of the same label, the nearest rows of
other labels that are still clearly less similar.

Vectors become whole numbers, so that scores are exact. Sorted along a Hilbert curve, neighbours in
space are neighbours in the stored table, which is cut into blocks of one label. A block's zone map
holds the least and the greatest value of each dimension. Interval arithmetic on it bounds the score
of an anchor with any row of the block, and so tells which blocks can hold rows within the score
windows of that anchor. Only these are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from caseflow.llm.scratch import stored
from caseflow.llm.words import list_column

BLOCK_ROWS = 1000
ZONES = 1000  # zone maps that a task holds at a time
VISITORS = 500  # anchors that are compared with a block at a time
CURVE_BITS = 4
NO_SCORE = -(1 << 62)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places of grid cells (rows of coordinates below 2**bits) along a Hilbert curve through all
    dimensions, as bytes in order of the curve. Follows Skilling's method of 2004: undo the
    turns of each level from the coarsest on, then a Gray code."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in x:
            inverted = axis >> level & 1 == 1
            swapped = np.where(inverted, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(inverted, low, swapped)
            axis ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    order = np.stack([axis >> level & 1 for level in range(bits - 1, -1, -1) for axis in x], axis=1)
    return np.packbits(order.astype(np.uint8), axis=1)


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of whole numbers as rows; shorter ones are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < column.value_lengths().to_numpy()[:, None]] = column.flatten().to_numpy()
    return rows


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows, through floating point where no sum can exceed its whole numbers."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 1 << 53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def hilbert_blocks(vectors: DataFrame, width: int, low: int, high: int) -> DataFrame:
    """``vectors`` (vec_id, label, x, anchor, n) with values from ``low`` to ``high``, stored along the
    curve with the number of their block.

    The first row of each block also has its zone map, ``low`` and ``high``. ``least`` of an anchor is
    a score that ``n`` other rows of its block reach.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = ((matrix(batch.column("x"), width) - low) / (high - low + 1) * (1 << CURVE_BITS)).astype(np.int64)
            keys = hilbert_keys(np.clip(cells, 0, (1 << CURVE_BITS) - 1), CURVE_BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([k.tobytes() for k in keys], pa.binary())],
                                             [*batch.schema.names, "place"])

    order = ["label", "place", "vec_id"]
    placed = vectors.mapInArrow(place, "vec_id long, label long, x array<long>, anchor boolean, n long, place binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        block, held = TaskContext.get().partitionId() << 32, []

        def block_of(table: pa.Table) -> pa.RecordBatch:
            x, anchor = matrix(table["x"], width), table["anchor"].to_numpy()
            least = np.full(len(table), NO_SCORE)
            n = int(table["n"][0].as_py())
            at = np.flatnonzero(anchor)
            if len(table) > n and len(at):
                scores = products(x[at], x)
                scores[np.arange(len(at)), at] = NO_SCORE
                least[at] = np.partition(scores, -n, axis=1)[:, -n]
            zone = [pa.array([v, *[None] * (len(table) - 1)], pa.list_(pa.int64())) for v in (x.min(axis=0), x.max(axis=0))]
            columns = [table[c].combine_chunks() for c in ("vec_id", "label", "x", "anchor")]
            return pa.RecordBatch.from_arrays([*columns, pa.array(least), pa.array(np.full(len(table), block)), *zone],
                                              ["vec_id", "label", "x", "anchor", "least", "block", "low", "high"])

        for batch in batches:
            held.append(batch)
            table = pa.Table.from_batches(held)
            labels = table["label"].to_numpy()
            start = 0
            for end in [*(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]:
                while end - start >= BLOCK_ROWS or start < end < len(labels):
                    size = min(BLOCK_ROWS, end - start)
                    yield block_of(table.slice(start, size))
                    start, block = start + size, block + 1
            held = table.slice(start).to_batches()
        if held:
            yield block_of(pa.Table.from_batches(held))

    return stored(placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        cut, "vec_id long, label long, x array<long>, anchor boolean, least long, block long, low array<long>, high array<long>"))


VISIT = "group long, visitor boolean, id long, label long, x array<long>, high array<long>, lows array<long>, highs array<long>, tags array<long>"
VISIT_COLUMNS = [field.split()[0] for field in VISIT.split(", ")]


def visits(hosts: DataFrame, visitors: DataFrame, meet: Callable[[pa.Table, pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Bring ``visitors`` to the ``hosts`` of their group. A task holds the hosts of one group, of
    which there are a bounded number, and reads the visitors as a stream, however many come."""
    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, []
        for batch in batches:
            groups, visitor = batch.column("group").to_numpy(), batch.column("visitor").to_numpy(zero_copy_only=False)
            cuts = (np.flatnonzero((np.diff(groups) != 0) | (visitor[1:] != visitor[:-1])) + 1).tolist()
            for start, end in zip([0, *cuts], [*cuts, len(groups)] if len(groups) else []):
                if groups[start] != group:
                    group, held = groups[start], []
                if not visitor[start]:
                    held.append(batch.slice(start, end - start))
                elif held:
                    table = pa.Table.from_batches(held)
                    for at in range(start, end, VISITORS):
                        yield meet(table, batch.slice(at, min(VISITORS, end - at)))

    return (hosts.unionByName(visitors, allowMissingColumns=True).select(*VISIT_COLUMNS).repartition("group").sortWithinPartitions("group", "visitor", "id")
            .mapInArrow(receive, schema))


def best_in_windows(blocks: DataFrame, anchors: DataFrame, width: int, same_label: bool, limit: int) -> DataFrame:
    """For each window of each anchor the ``limit`` best rows with a score inside it, ties by smaller id.

    ``anchors`` has id, label, x and equally long lists: lows and highs (of the windows, both
    included) and tags. Returns anchor_id, tag, rank, vec_id and score. An anchor never finds itself.
    """
    zones = blocks.where("low is not null")
    groups = max(-(-zones.count() // ZONES), 1)
    hosts = zones.select(F.pmod(F.xxhash64("block"), F.lit(groups)).alias("group"), F.lit(False).alias("visitor"), F.col("block").alias("id"),
                         "label", F.col("low").alias("x"), "high")
    visitors = anchors.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"), F.lit(True).alias("visitor"),
                              "id", "label", "x", "lows", "highs", "tags")

    def choose(zones: pa.Table, part: pa.RecordBatch) -> pa.RecordBatch:
        """One row for each anchor and block whose possible scores meet one of its windows."""
        low, high, x = matrix(zones["x"], width), matrix(zones["high"], width), matrix(part.column("x"), width)
        up, down = np.maximum(x, 0), np.minimum(x, 0)
        most, least = products(up, high) + products(down, low), products(up, low) + products(down, high)
        needed = np.zeros(most.shape, bool)
        for lows, highs in windows(part):
            needed |= (most >= lows[:, None]) & (least <= highs[:, None])
        needed &= (part.column("label").to_numpy()[:, None] == zones["label"].to_numpy()) == same_label
        anchor, zone = np.nonzero(needed)
        chosen = part.take(pa.array(anchor))
        return chosen.set_column(0, "group", zones["id"].combine_chunks().take(pa.array(zone)))

    def read(rows: pa.Table, part: pa.RecordBatch) -> pa.RecordBatch:
        ids = rows["id"].to_numpy()
        scores = products(matrix(part.column("x"), width), matrix(rows["x"], width))
        anchor = part.column("id").to_numpy()
        # The rows come sorted by id, so a stable order leaves ties with the smaller id first.
        scores[anchor[:, None] == ids] = NO_SCORE
        order = np.argsort(-scores, axis=1, kind="stable")
        found = []
        tags = matrix(part.column("tags"), int(part.column("tags").value_lengths().to_numpy().max()))
        for k, (lows, highs) in enumerate(windows(part)):
            above = (scores > highs[:, None]).sum(axis=1)
            n = np.minimum((scores >= np.maximum(lows, NO_SCORE + 1)[:, None]).sum(axis=1) - above, limit).clip(0)
            row = np.repeat(np.arange(len(anchor)), n)
            at = order[row, np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - above, n)]
            found.append((anchor[row], tags[row, k], ids[at], scores[row, at]))
        columns = [np.concatenate(c) for c in zip(*found)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "tag", "vec_id", "score"])

    def windows(part: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Lows and highs of all first windows, all second ones, and so on; missing ones are empty."""
        lengths = part.column("lows").value_lengths().to_numpy()
        lows, highs = (matrix(part.column(c), int(lengths.max())) for c in ("lows", "highs"))
        for k in range(lows.shape[1]):
            yield np.where(lengths > k, lows[:, k], 1), np.where(lengths > k, highs[:, k], 0)

    chosen = visits(hosts, visitors, choose, VISIT)
    members = blocks.select(F.col("block").alias("group"), F.lit(False).alias("visitor"), F.col("vec_id").alias("id"), "label", "x")
    found = visits(members, chosen, read, "anchor_id long, tag long, vec_id long, score long")
    best = Window.partitionBy("anchor_id", "tag").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)


def hard_negatives(vectors: DataFrame, anchor: Column, n_positives: int = 5, n_negatives: int = 10,
                   percent: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """Hard negatives of every anchor and each of its positives.

    ``vectors`` has a unique long vec_id, an integer label and an array ``embedding``; other columns
    are ignored. Rows with a null label, a null vector, or a null or non-finite component take no
    part; shorter vectors are filled up with zeros. ``anchor`` is a condition on vec_id. Components
    are multiplied by ``scale`` and rounded down. The positives of an anchor are the ``n_positives``
    other rows of its label with the highest inner product; its negatives for each of them are the
    first ``n_negatives`` rows of other labels whose score is from ``percent[0]`` to ``percent[1]`` %
    of the positive's. Ties go to the smaller vec_id. Fewer are returned where there are no more.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    """
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    usable = (vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
              .where(f"vec_id is not null and label is not null and embedding is not null and {finite}")
              .select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x * scale)).alias("x"),
                      F.coalesce(anchor, F.lit(False)).alias("anchor"), F.lit(n_positives).cast("long").alias("n")))
    width, least, most = usable.agg(F.max(F.size("x")), F.min(F.array_min("x")), F.max(F.array_max("x"))).first()
    width = max(width or 0, 1)
    blocks = hilbert_blocks(usable, width, least or 0, most or 0)

    one = lambda value: F.array(F.lit(value).cast("long") if isinstance(value, int) else F.col(value))
    anchors = blocks.where("anchor").select(F.col("vec_id").alias("id"), "label", "x", one("least").alias("lows"),
                                            one(-NO_SCORE).alias("highs"), one(0).alias("tags"))
    positives = stored(best_in_windows(blocks, anchors, width, True, n_positives).select("anchor_id", "vec_id", "score"))
    low, high = (f"{share} * p.score" for share in percent)
    windows = (positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("found"))
               .select("id", F.expr(f"transform(found, p -> ({low} + pmod(-{low}, 100L)) div 100)").alias("lows"),
                       F.expr(f"transform(found, p -> ({high} - pmod({high}, 100L)) div 100)").alias("highs"),
                       F.col("found.vec_id").alias("tags")))
    seekers = anchors.select("id", "label", "x").join(windows, "id")
    negatives = best_in_windows(blocks, seekers, width, False, n_negatives)
    return (negatives.withColumnRenamed("vec_id", "negative_id").withColumnRenamed("score", "negative_score")
            .join(positives.select("anchor_id", F.col("vec_id").alias("tag"), F.col("score").alias("positive_score")), ["anchor_id", "tag"])
            .select("anchor_id", F.col("tag").alias("positive_id"), "rank", "negative_id", "positive_score", "negative_score"))
