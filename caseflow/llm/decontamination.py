"""Benchmark passages in training documents, found through suffix arrays.

Each task builds suffix arrays over the words of its documents, shard by shard, and looks up
every suffix of the benchmark items by binary search. Documents never move; what travels is
the benchmark, in blocks of bounded size, one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.llm.words import LETTERS, list_column, slices, span_codes, word_codes

BLOCK_WORDS = 2_000_000
SEED_BITS = 20
FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("starts", T.ArrayType(T.IntegerType())),
    T.StructField("ends", T.ArrayType(T.IntegerType())),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("longest", T.IntegerType()),
    T.StructField("longest_start", T.IntegerType()),
])


@dataclass
class Block:
    """Benchmark suffixes, cut to the window length; items of equal words stand once.

    ``words`` has one row of codes for each suffix, filled up with 0; ``lengths`` its words;
    ``owner`` the item sequence it comes from, and ``ids`` all item ids of each sequence.
    """
    words: np.ndarray
    lengths: np.ndarray
    owner: np.ndarray
    ids: list[list[str]]
    shortest: int
    seeds: np.ndarray


def padded_rows(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """``width`` codes from each start on, 0 from the matching end on."""
    at = starts[:, None] + np.arange(width)
    return np.where(at < ends[:, None], codes[np.minimum(at, max(len(codes) - 1, 0))] if len(codes) else 0, 0).astype(np.uint64)


def make_block(items: dict[bytes, list[str]], window: int) -> Block:
    sequences = [np.frombuffer(key, np.uint64) for key in items]
    codes, bounds = np.concatenate(sequences), np.concatenate([[0], np.cumsum([len(s) for s in sequences])])
    counts = np.maximum(np.diff(bounds) - window + 1, 1)
    owner = np.repeat(np.arange(len(sequences)), counts)
    starts = bounds[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    lengths = np.minimum(bounds[owner + 1] - starts, window)
    shortest = int(lengths.min())
    seeds = np.zeros(1 << SEED_BITS, bool)
    seeds[span_codes(codes, starts, starts + shortest) >> np.uint64(64 - SEED_BITS)] = True
    return Block(padded_rows(codes, starts, starts + lengths, window), lengths, owner, list(items.values()), shortest, seeds)


def benchmark_blocks(benchmark: DataFrame, window: int) -> Iterator[Block]:
    """The items in blocks of about BLOCK_WORDS words, read partition by partition."""
    items: dict[bytes, list[str]] = {}
    held = 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").where("item_id is not null").toLocalIterator():
        codes, _ = word_codes(pa.array([row.text], pa.string()), LETTERS)
        if len(codes):
            held += len(codes) * (codes.tobytes() not in items)
            items.setdefault(codes.tobytes(), []).append(row.item_id)
        if held >= BLOCK_WORDS:
            yield make_block(items, window)
            items, held = {}, 0
    if items:
        yield make_block(items, window)


class SuffixArray:
    """Word positions of a shard in the order of the words that follow, compared over ``width``
    words. Positions whose first words begin no benchmark suffix are left out from the start."""

    def __init__(self, codes: np.ndarray, bounds: np.ndarray, block: Block):
        width = block.words.shape[1]
        text_ends = np.repeat(bounds[1:], np.diff(bounds))
        starts = np.arange(max(len(codes) - block.shortest + 1, 0))
        seeds = span_codes(codes, starts, starts + block.shortest) >> np.uint64(64 - SEED_BITS)
        starts = starts[block.seeds[seeds] & (starts + block.shortest <= text_ends[:len(starts)])]
        rows = padded_rows(codes, starts, text_ends[starts], width)
        order = np.lexsort(rows.T[::-1])
        self.positions, self.rows = starts[order], rows[order]

    def ranges(self, words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query the range of suffixes that start with its first ``lengths`` words."""
        counted = np.arange(words.shape[1]) < lengths[:, None]

        def search(after_equal: bool) -> np.ndarray:
            low, high = np.zeros(len(words), np.int64), np.full(len(words), len(self.rows))
            while (active := np.flatnonzero(low < high)).size:
                middle = (low[active] + high[active]) // 2
                rows, wanted = self.rows[middle], words[active]
                differs = (rows != wanted) & counted[active]
                first = differs.argmax(axis=1)[:, None]
                less = np.take_along_axis(rows, first, 1)[:, 0] < np.take_along_axis(wanted, first, 1)[:, 0]
                right = np.where(differs.any(axis=1), less, after_equal)
                low[active] = np.where(right, middle + 1, low[active])
                high[active] = np.where(right, high[active], middle)
            return low
        return search(False), search(True)


def found_column(codes: np.ndarray, bounds: np.ndarray, block: Block) -> pa.Array:
    """What FOUND describes, for each text of a shard."""
    array = SuffixArray(codes, bounds, block)
    low, high = array.ranges(block.words, block.lengths)
    counts = high - low
    suffix = np.repeat(np.arange(len(low)), counts)
    at = array.positions[low[suffix] + np.arange(len(suffix)) - np.repeat(np.cumsum(counts) - counts, counts)]
    # Matches of following suffixes at following words are one longer match.
    order = np.lexsort((at, suffix - at))
    suffix, at = suffix[order], at[order]
    ends = at + block.lengths[suffix]
    text = np.searchsorted(bounds, at, side="right") - 1
    joined = np.zeros(len(at), bool)
    joined[1:] = (np.diff(at) == 1) & (np.diff(suffix) == 1) & (np.diff(text) == 0) & (np.diff(block.owner[suffix]) == 0)
    first = np.flatnonzero(~joined)
    last = np.append(first[1:], len(at)) - 1 if len(at) else first
    start, end, text, owner = at[first], ends[last], text[first], block.owner[suffix[first]]
    order = np.lexsort((start, text))
    start, end, text, owner = start[order], end[order], text[order], owner[order]

    n_texts, begin = len(bounds) - 1, bounds[text]
    cuts = np.searchsorted(text, np.arange(n_texts + 1))
    items = [sorted({i for o in set(owner[a:b].tolist()) for i in block.ids[o]}) if b > a else [] for a, b in zip(cuts, cuts[1:])]
    best = np.lexsort((start, -(end - start), text))[cuts[:-1][np.diff(cuts) > 0]]
    longest, longest_start = np.zeros(n_texts, np.int32), np.full(n_texts, -1, np.int32)
    longest[text[best]], longest_start[text[best]] = (end - start)[best], (start - begin)[best]
    lengths = np.diff(cuts)
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(bounds)), list_column((start - begin).astype(np.int32), lengths),
         list_column((end - begin).astype(np.int32), lengths), pa.array(items, pa.list_(pa.string())),
         pa.array(longest), pa.array(longest_start, mask=longest_start < 0)], names=FOUND.names)


def with_matches(docs: DataFrame, block: Block, name: str) -> DataFrame:
    """``docs`` with one more column, ``name``, of type FOUND."""
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = found_column(*word_codes(part.column("text"), LETTERS), shared.value)
            yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, name])
    return docs.mapInArrow(scan, T.StructType([*docs.schema.fields, T.StructField(name, FOUND)]))


def covered(starts: Column, ends: Column) -> Column:
    """How many words lie in at least one of the spans."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(F.array_sort(F.arrays_zip(starts.alias("s"), ends.alias("e"))), zero, lambda had, span: F.struct(
        (had["n"] + F.greatest(span["e"] - F.greatest(span["s"], had["end"]), F.lit(0))).alias("n"),
        F.greatest(had["end"], span["e"]).alias("end")))["n"].cast("long")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document the words that stand in verbatim benchmark passages.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are ignored.
    Words are runs of letters and digits, A-Z in lower case. ``window`` following words of an
    item count wherever they occur; an item of fewer words counts as a whole. Null, empty and
    wordless texts match nothing, on either side; items without id are left out, and those that
    share an id count once. Returns doc_id, n_words, n_hit (words inside matches), items (sorted
    as text), longest (words of the longest match) and longest_start (its first word, or null).
    """
    names = []
    frame = docs.select("doc_id", "text")
    for block in benchmark_blocks(benchmark, window):
        names.append(f"found_{len(names)}")
        frame = with_matches(frame, block, names[-1])
    if not names:
        empty = make_block({np.zeros(1, np.uint64).tobytes(): []}, window)
        names, frame = ["found_0"], with_matches(frame, empty, "found_0")
    merged = lambda field: F.flatten(F.array(*(F.col(n)[field] for n in names)))
    best = F.array_max(F.array(*(F.struct(F.col(n)["longest"].alias("n"), (-F.col(n)["longest_start"]).alias("at")) for n in names)))
    return frame.select("doc_id", F.col(names[0])["n_words"].alias("n_words"),
                        covered(merged("starts"), merged("ends")).alias("n_hit"),
                        F.array_sort(F.array_distinct(merged("items"))).alias("items"),
                        best["n"].alias("longest"), (-best["at"]).alias("longest_start"))


def decontaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs``, all columns kept, without the documents that hold a benchmark passage."""
    columns = docs.columns
    name = "found_" + "_".join(columns)
    for block in benchmark_blocks(benchmark, window):
        docs = with_matches(docs, block, name).where(F.size(F.col(f"`{name}`")["items"]) == 0).select(
            *(F.col(f"`{c}`") for c in columns))
    return docs
