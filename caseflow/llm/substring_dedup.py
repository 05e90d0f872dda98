"""Passages that stand in several documents, word for word or with small changes.

Documents share a passage when they share seeds in the same order. A seed is six words of seven in
a row: the fifth may differ, so that texts with every fifth word changed share seeds too. All seeds
of all texts count. Each place of a seed is matched with an earlier document that has it: one match,
however many documents share it. Per pair of documents, matches in the same order on both sides form
chains; a Fenwick tree finds the best predecessor of each under a cost for gaps. Only chains that
score more than a lone seed are aligned, the best ones first: from their matches outwards, word by
word, until the texts no longer agree.

Seeds travel packed: one row holds all seeds of some megabytes of text that fall into one range of
codes, so that a seed takes about eight bytes in the shuffle. Seeds are matched with the first
document that has them. Only one that many texts of such a slice share is matched within the slice,
so that a very common one is sent on from the first of these texts alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.groups import sorted_groups
from caseflow.llm.words import LETTERS, list_column, mixed, slices, span_codes, word_codes

SPAN = 7
GAP_COST = 0.3
LONGEST_GAP = 40
LEAST_CHAIN = SPAN + 2  # a lone seed is a common phrase
REACH = 400  # words before the first and after the last match of two documents that are aligned
ANCHOR = 4  # words in a row that must agree after a gap
SHORTEST_PART = 16  # shorter ones are common phrases
RANGE_BYTES = 12 << 20  # text whose seeds make up one range of codes on average
LEAST_RANGES = 64
COMMON = 64  # times that a seed comes again in one slice of texts until it is matched there
MARKS = 63488  # UTF-16 units that stand for a character of their own

PACKED = "code_range long, seeds binary, docs binary, places binary, doc_id long, other long, matches array<long>"


def planes(values: np.ndarray) -> bytes:
    """The first bytes of all values, then all second ones and so on: equal ones lie together and compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def seed_places(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code (48 bits), text and first word of every seed, in the order of the texts."""
    at = np.arange(max(len(codes) - SPAN + 1, 0))
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(at)]
    inside = at + SPAN <= bounds[text + 1]
    at, text = at[inside], text[inside]
    seed = mixed(span_codes(codes, at, at + 4) + np.uint64(3) * span_codes(codes, at + 5, at + SPAN))
    return seed >> np.uint64(16), text, at - bounds[text]


def matched(seed: np.ndarray, doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose seed a document with a smaller id has too, and for each the first row of that seed."""
    order = np.argsort(seed, kind="stable")
    same = seed[order][1:] == seed[order][:-1]
    shared = np.zeros(len(seed), bool)
    shared[1:] |= same
    shared[:-1] |= same
    order = order[shared]
    order = order[np.lexsort((at[order], doc[order], seed[order]))]
    ordered = seed[order]
    first = np.r_[True, ordered[1:] != ordered[:-1]][:len(order)]
    heads = order[first][np.cumsum(first) - 1]
    later = doc[order] != doc[heads]
    return order[later], heads[later]


def match_rows(doc: np.ndarray, at: np.ndarray, rows: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Document, other document and their matches, each packed as one number: place, then place in the other."""
    order = np.lexsort((at[rows], doc[heads], doc[rows]))
    rows, heads = rows[order], heads[order]
    own, other = doc[rows], doc[heads]
    starts = np.flatnonzero(np.r_[True, (np.diff(own) != 0) | (np.diff(other) != 0)][:len(rows)])
    return own[starts], other[starts], list_column((at[rows] << 32) | at[heads], np.diff(np.r_[starts, len(rows)]))


def packed(schema: pa.Schema, n: int, **columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)


def arrow_schema() -> pa.Schema:
    return pa.schema([("code_range", pa.int64()), ("seeds", pa.binary()), ("docs", pa.binary()), ("places", pa.binary()),
                      ("doc_id", pa.int64()), ("other", pa.int64()), ("matches", pa.list_(pa.int64()))])


def packed_seeds(docs: DataFrame, n_ranges: int) -> DataFrame:
    """Rows of two kinds: seeds of one range of codes, and matches found within one slice of texts."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = arrow_schema()
        for part in slices(batches):
            seed, text, at = seed_places(*word_codes(part.column("text"), LETTERS))
            doc = part.column("doc_id").to_numpy()[text]
            rows, heads = matched(seed, doc, at)
            common = np.bincount(heads, minlength=1)[heads] >= COMMON
            rows, heads = rows[common], heads[common]
            if len(rows):
                own, other, matches = match_rows(doc, at, rows, heads)
                yield packed(schema, len(own), code_range=own % n_ranges, doc_id=own, other=other, matches=matches)
            left = np.ones(len(seed), bool)
            left[rows] = False
            seed, doc, at = seed[left], doc[left], at[left]
            code_range = (seed % np.uint64(n_ranges)).astype(np.int64)
            order = np.argsort(code_range, kind="stable")
            cuts = np.flatnonzero(np.diff(code_range[order])) + 1
            groups = np.split(order, cuts) if len(order) else []
            yield packed(schema, len(groups), code_range=[int(code_range[g[0]]) for g in groups],
                         seeds=[planes(seed[g])[:6 * len(g)] for g in groups],
                         docs=[planes(np.diff(doc[g], prepend=0)) for g in groups],
                         places=[planes(at[g].astype(np.int32)) for g in groups])
    return docs.mapInArrow(find, PACKED)


def pair_matches(seeds: DataFrame, n_ranges: int) -> DataFrame:
    """(doc_id, other, matches) from the seeds of whole ranges; a pair may have several rows."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "other", "matches"]
        for table, bounds in sorted_groups(batches, ["code_range"]):
            for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
                group = table.slice(start, end - start)
                for batch in group.filter(group["other"].is_valid()).select(names).to_batches():
                    yield batch
                rows = group.filter(group["seeds"].is_valid())
                if not len(rows):
                    continue
                seed = np.concatenate([from_planes(s.as_py() + bytes(len(s.as_py()) // 3), np.uint64) for s in rows["seeds"]])
                doc = np.concatenate([np.cumsum(from_planes(d.as_py(), np.int64)) for d in rows["docs"]])
                at = np.concatenate([from_planes(p.as_py(), np.int32) for p in rows["places"]]).astype(np.int64)
                found = matched(seed, doc, at)
                if len(found[0]):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in match_rows(doc, at, *found)], names)
    return (seeds.repartition(n_ranges, "code_range").sortWithinPartitions("code_range")
            .mapInArrow(match, "doc_id long, other long, matches array<long>"))


def runs(matches: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed matches as runs of neighbours on both sides: place, place in the other text, and length."""
    matches = np.sort(matches)
    at, other = matches >> 32, matches & 0xFFFFFFFF
    order = np.lexsort((at, other - at))
    at, other = at[order], other[order]
    starts = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(other) != 1)])
    lengths = np.diff(np.r_[starts, len(at)])
    order = np.argsort(at[starts], kind="stable")
    return at[starts][order], other[starts][order], lengths[order]


def chains(at: np.ndarray, other: np.ndarray, lengths: np.ndarray) -> list[tuple[float, list[int]]]:
    """Runs of matches that stand in the same order on both sides: score and rows, best chains first.

    ``at`` is ascending. The best score of a chain that ends in a run is the words of the run plus
    the score of its best predecessor, less GAP_COST for each word between them. The Fenwick tree
    holds, for places in the other text, the best score so far with this cost already added, so the
    maximum of a prefix is the answer.
    """
    ranks = np.searchsorted(np.unique(other), other) + 1
    size = int(ranks.max(initial=0))
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (size + 1)
    before, scores = [-1] * len(at), [0.0] * len(at)
    ends, other_ends = (at + lengths).tolist(), (other + lengths).tolist()
    for i, (x, y, n, rank) in enumerate(zip(at.tolist(), other.tolist(), lengths.tolist(), ranks.tolist())):
        best, node = (-1e18, -1), rank - 1
        while node:
            best = max(best, tree[node])
            node &= node - 1
        gain = best[0] - GAP_COST * (x + y) / 2
        j = best[1]
        scores[i] = SPAN - 1 + n
        if gain > 0 and x - ends[j] <= LONGEST_GAP and y - other_ends[j] <= LONGEST_GAP:
            before[i], scores[i] = j, scores[i] + gain
        held, node = (scores[i] + GAP_COST * (ends[i] + other_ends[i]) / 2, i), rank
        while node <= size:
            tree[node] = max(tree[node], held)
            node += node & -node
    found, used = [], [False] * len(at)
    for i in sorted(range(len(at)), key=scores.__getitem__, reverse=True):
        chain, score = [], scores[i]
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            found.append((score - (scores[i] if i >= 0 else 0.0), chain[::-1]))
    return sorted(found, key=lambda c: -c[0])


def chained(pairs: DataFrame) -> DataFrame:
    """(doc_id, other, at, other_at): for each pair the first and last match of every run in its chains.

    The best chains come first, and in each the longest runs: repeated words can match at several places,
    long runs at the right one.
    """
    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in sorted_groups(batches, ["doc_id", "other"]):
            doc, other, lists = table["doc_id"].to_numpy(), table["other"].to_numpy(), table["matches"].combine_chunks()
            ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
            kept, places = [], []
            for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
                at, other_at, lengths = runs(values[ends[start]:ends[end]])
                rows = [i for score, c in chains(at, other_at, lengths) if score >= LEAST_CHAIN
                        for i in sorted(c, key=lengths.__getitem__, reverse=True)]
                if rows:
                    kept.append(start)
                    last = lengths[rows] - 1
                    places.append([np.stack([p[rows], p[rows] + last], axis=1).ravel() for p in (at, other_at)])
            if kept:
                sizes = np.array([len(p[0]) for p in places])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc[kept]), pa.array(other[kept]), *(list_column(np.concatenate([p[i] for p in places]), sizes) for i in (0, 1))],
                    ["doc_id", "other", "at", "other_at"])
    return (pairs.repartition("doc_id", "other").sortWithinPartitions("doc_id", "other")
            .mapInArrow(chain, "doc_id long, other long, at array<long>, other_at array<long>"))


def word_marks(docs: DataFrame) -> DataFrame:
    """(text_id, marks): each text with one UTF-16 character for each word, chosen by the word's code."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            codes, bounds = word_codes(part.column("text"), LETTERS)
            units = (codes % MARKS).astype(np.uint16)
            units[units >= 0xD800] += 0x800
            marks = units.astype("<u2").tobytes()
            rows = [marks[2 * a:2 * b] for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, pa.binary())], ["text_id", "marks"])
    return docs.mapInArrow(mark, "text_id long, marks binary")


def equal_run(a: str, b: str, p: int, q: int) -> int:
    """How many words agree from places p and q on."""
    start, step = p, 8
    while step:
        piece = a[p:p + step]
        if len(piece) == step and piece == b[q:q + step]:
            p, q, step = p + step, q + step, 2 * step
        else:
            step //= 2
            while step and a[p:p + step] != b[q:q + step]:
                step //= 2
            if step and len(a) - p >= step and len(b) - q >= step:
                p, q = p + step, q + step
    return p - start


def extended(a: str, b: str, p: int, q: int, cost: float) -> tuple[int, int]:
    """How far the texts agree from places p and q on, and how many of these words are equal.

    Where words differ, the nearest place after them is taken from which ANCHOR words agree again.
    The end is where the equal words, less ``cost`` for each other word, are most.
    """
    start, same, score = p, 0, 0.0
    best = (0.0, 0, 0)
    while True:
        run = equal_run(a, b, p, q)
        p, q, same, score = p + run, q + run, same + run, score + run
        if score > best[0]:
            best = (score, p - start, same)
        step, gap = LONGEST_GAP + 1, (0, 0)
        for i in range(LONGEST_GAP + 1):
            if i >= step or p + i + ANCHOR > len(a):
                break
            word = a[p + i:p + i + ANCHOR]
            if word == b[q + i:q + i + ANCHOR]:
                step, gap = i, (i, i)
                break
            j = b.find(word, q, q + step - 1 + ANCHOR) - q
            if j >= 0 and max(i, j) < step:
                step, gap = max(i, j), (i, j)
        if step > LONGEST_GAP:
            return best[1:]
        equal = sum(x == y for x, y in zip(a[p:p + step], b[q:q + step])) if gap[0] == gap[1] else 0
        p, q, same, score = p + gap[0], q + gap[1], same + equal, score + equal - cost * (step - equal)
        if score < best[0] - cost * LONGEST_GAP:
            return best[1:]


def aligned(a: str, b: str, at: np.ndarray, other: np.ndarray, percent: int) -> Iterator[tuple[int, int, int, int]]:
    """First word, end, number of equal words and distance to the place in ``b`` of all parts of ``a`` that ``b`` holds too."""
    covered, back, other_back = bytearray(len(a)), a[::-1], b[::-1]
    cost = 0.95 * percent / max(100 - percent, 1)
    for x, y in zip(at.tolist(), other.tolist()):
        if covered[x]:
            continue
        right, same = extended(a, b, x, y, cost)
        left, more = extended(back, other_back, len(a) - x, len(b) - y, cost)
        covered[x - left:x + max(right, 1)] = b"\1" * (left + max(right, 1))
        if left + right >= SHORTEST_PART:
            yield x - left, x + right, same + more, y - x


def joined(parts: list[tuple[int, int, int, int]], least_words: int, percent: int) -> Iterator[tuple[int, int, int]]:
    """First word, end and number of equal words of passages made of parts that touch in both documents."""
    held: list[list[int]] = []
    for first, stop, same, distance in sorted(parts):
        for passage in held:
            if first <= passage[1] and abs(distance - passage[3]) <= LONGEST_GAP:
                new = max(stop - passage[1], 0)
                passage[2] += new * same // (stop - first)
                passage[1], passage[3] = passage[1] + new, distance
                break
        else:
            held = [p for p in held if p[1] >= first or p[1] - p[0] >= least_words]
            held.append([first, stop, same, distance])
    for first, stop, same, _ in held:
        if stop - first >= least_words and 100 * same >= percent * (stop - first):
            yield first, stop, same


def repeated_passages(docs: DataFrame, least_words: int = 50, percent: int = 80) -> DataFrame:
    """Passages of at least ``least_words`` words that an earlier document holds too.

    ``docs`` has a unique long doc_id and a text; other columns are ignored. Words are runs of
    letters and digits, A-Z in lower case. Returns one row for each passage: doc_id, first_word and
    end_word (from 0, end excluded), other_ids (documents with a smaller id that hold it as a whole)
    and agreement, the share of its words found there, at least ``percent`` %. A passage within a
    longer one has no row; passages from different documents may overlap. The first document with a
    passage has no row for it, and neither have documents without one, nor null, empty or short
    texts, nor texts without doc_id. Of several earlier documents with a passage, at least one is named.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    marks = word_marks(docs)
    n_ranges = max(LEAST_RANGES, size // RANGE_BYTES)
    pairs = chained(pair_matches(packed_seeds(docs, n_ranges), n_ranges))

    def cut(pairs: DataFrame, key: str, place: str, name: str) -> DataFrame:
        """With the words of one side around its places, and the first of these words."""
        begin = F.greatest(F.array_min(place) - REACH, F.lit(0)).cast("int")
        length = (F.array_max(place) + REACH - F.col(f"{name}_from")).cast("int")
        return (pairs.join(marks, F.col(key) == F.col("text_id")).withColumn(f"{name}_from", begin)
                .withColumn(name, F.substring("marks", 2 * F.col(f"{name}_from") + 1, 2 * length))
                .drop("text_id", "marks"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            columns = (batch.column(c) for c in ("doc_id", "other", "own", "own_from", "others", "others_from", "at", "other_at"))
            for doc, other, own, begin, others, other_begin, at, other_at in zip(*columns):
                begin, other_begin = begin.as_py(), other_begin.as_py()
                parts = aligned(own.as_py().decode("utf-16-le"), others.as_py().decode("utf-16-le"),
                                at.values.to_numpy() - begin, other_at.values.to_numpy() - other_begin, percent)
                rows += [(doc.as_py(), begin + first, begin + stop, same, other.as_py())
                         for first, stop, same in joined(list(parts), least_words, percent)]
            names = ("doc_id", "first", "stop", "same", "other")
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(5)], names)

    found = cut(cut(pairs, "doc_id", "at", "own"), "other", "other_at", "others").mapInArrow(
        align, "doc_id long, first long, stop long, same long, other long")
    spans = found.groupBy("doc_id", "first", "stop").agg(
        F.sort_array(F.collect_set("other")).alias("other_ids"), F.max("same").alias("same"))
    longer = Window.partitionBy("doc_id").orderBy("first", F.desc("stop")).rowsBetween(Window.unboundedPreceding, -1)
    return (spans.withColumn("reached", F.max("stop").over(longer)).where("reached is null or stop > reached")
            .select("doc_id", F.col("first").alias("first_word"), F.col("stop").alias("end_word"), "other_ids",
                    (F.col("same") / (F.col("stop") - F.col("first"))).alias("agreement")))
