"""How the tokens of two tokenizers lie on the same texts.

Tokenizer A is byte-level BPE (a ``tokenizers`` JSON file), tokenizer B a ``sentencepiece`` model.
Neither has tokens across a single space between two other characters, so texts are cut there and
each different word of a block of texts is encoded and aligned once.

Most tokens match one to one. A fixed array gives for each id of A the id of B with the same bytes;
such pairs are counted in vectors as long as the vocabulary. Only all other pairs are shuffled,
as one count for each block of texts.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caseflow.llm.scratch import stored
from caseflow.llm.words import list_column

BLOCK_CHARS = 8 << 20
ENCODED_WORDS = 10_000
PAIR_SHIFT = 20  # a pair of ids is one number, with that of B in the lower bits
WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")

ALIGNED = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,"
           " words array<int>, times array<int>")
# Of a whole block, only in its first row.
BLOCK = ("word_links array<int>, links array<int>, pairs array<long>, pair_texts array<int>,"
         " same array<int>, same_texts array<int>")


def byte_letters() -> dict[str, int]:
    """The bytes that the letters of a byte-level vocabulary stand for: visible Latin-1 characters
    for themselves, characters from 256 on for the others in order."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {**{chr(b): b for b in visible}, **{chr(256 + i): b for i, b in enumerate(others)}}


class TokenizerPair:
    """Both tokenizers with the bytes of their tokens."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self.a = Tokenizer.from_str(byte_level.decode())
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        letters = byte_letters()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, rank in json.loads(byte_level)["model"]["vocab"].items():
            self.a_bytes[rank] = bytes(letters[x] for x in token)
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        ids = {}
        for i in sorted(range(len(self.b_bytes)), key=self.b.is_byte, reverse=True):
            ids[self.b_bytes[i]] = i  # a piece is used rather than the single byte it equals
        self.same = np.array([ids.get(token, -1) if token else -1 for token in self.a_bytes])
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in x]) for x in (self.a_bytes, self.b_bytes))
        # Each id as text with what follows it: inside a side of a group, or at its end.
        self.texts = np.array([f"{i}{sign}" for n, signs in ((len(self.a_bytes), ",|"), (len(self.b_bytes), ",;"))
                               for sign in signs for i in range(n)], object)

    def encode_a(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.a.encode_batch_fast([f" {word}" for word in words], add_special_tokens=False)]

    def encode_b(self, words: list[str]) -> list[list[int]]:
        return self.b.encode(words, num_threads=1)  # adds the space itself

    def _piece_bytes(self, i: int) -> bytes:
        if self.b.is_control(i) or self.b.is_unknown(i):
            return b""
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()


@lru_cache(maxsize=1)
def tokenizer_pair(byte_level: bytes, pieces: bytes) -> TokenizerPair:
    """Kept by a Python worker for its next tasks."""
    return TokenizerPair(byte_level, pieces)


def tokens_of(words: list[str], encode: Callable[[list[str]], list[list[int]]], token_bytes: list[bytes]
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all words one after the other, how many each has, and whether their bytes are a space and
    the word. Encodes a part of the words at a time, as the encoder's answers take much memory."""
    ids, counts, sound = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, bool)]
    for start in range(0, len(words), ENCODED_WORDS):
        part = words[start:start + ENCODED_WORDS]
        rows = encode(part)
        sound.append(np.array([b"".join([token_bytes[i] for i in row]) == b" " + word.encode() for row, word in zip(rows, part)], bool))
        counts.append(np.array([len(row) for row in rows], np.int64))
        ids.append(np.fromiter(chain.from_iterable(rows), np.int64, counts[-1].sum()))
    return np.concatenate(ids), np.concatenate(counts), np.concatenate(sound)


class AlignedWords:
    """Different words, aligned all at once: their tokens stand one after the other, and as no token
    spans two words, one pass over the ends of all tokens finds the groups and links of each."""

    def __init__(self, pair: TokenizerPair, words: list[str]):
        a, self.n_a, a_sound = tokens_of(words, pair.encode_a, pair.a_bytes)
        b, self.n_b, b_sound = tokens_of(words, pair.encode_b, pair.b_bytes)
        self.sound = a_sound & b_sound
        a, b = a[np.repeat(self.sound, self.n_a)], b[np.repeat(self.sound, self.n_b)]
        self.n_a, self.n_b = self.n_a * self.sound, self.n_b * self.sound
        a_ends, b_ends = np.cumsum(pair.a_lengths[a]), np.cumsum(pair.b_lengths[b])
        ends = np.concatenate([[0], a_ends])[np.cumsum(self.n_a)]

        # Between two neighbouring ends of any tokens lies one token of each side: a link.
        cuts = np.union1d(a_ends, b_ends)
        links = a[np.searchsorted(a_ends, cuts)] << PAIR_SHIFT | b[np.searchsorted(b_ends, cuts)]
        self.n_links = np.diff(np.searchsorted(cuts, ends, side="right"), prepend=0)
        self.pairs, self.links = np.unique(links, return_inverse=True)

        groups = np.intersect1d(a_ends, b_ends, assume_unique=True)
        self.n_groups = np.diff(np.searchsorted(groups, ends, side="right"), prepend=0)
        a_group, b_group = np.searchsorted(groups, a_ends), np.searchsorted(groups, b_ends)
        n = len(pair.a_bytes)
        text = np.concatenate([a + n * (groups[a_group] == a_ends),
                               2 * n + b + len(pair.b_bytes) * (groups[b_group] == b_ends)])
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        parts = pair.texts[text[order]].tolist()
        word_ends = np.cumsum(self.n_a + self.n_b).tolist()
        self.texts = ["".join(parts[start:end]) for start, end in zip([0, *word_ends], word_ends)]


def aligned_block(pair: TokenizerPair, block: int, doc_ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
    """The rows of one block of texts."""
    split = [WORD_BREAK.split(text) if text else [] for text in texts]
    different = list(dict.fromkeys(chain.from_iterable(split)))
    words, place = AlignedWords(pair, different), dict(zip(different, range(len(different))))
    rows = [np.array([place[word] for word in row], np.int64) for row in split]
    rows = [row if words.sound[row].all() else row[:0] for row in rows]
    bounds = np.cumsum([0, *map(len, rows)])
    flat = np.concatenate([np.zeros(0, np.int64), *rows])

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values[flat])])
        return np.diff(sums[bounds])

    digests = [hashlib.sha256("".join([words.texts[w] for w in row.tolist()])[:-1].encode()).hexdigest() if len(row) else ""
               for row in rows]
    word_ends = np.cumsum(words.n_links)
    counted = [np.unique(row, return_counts=True) for row in rows]
    n_texts, last = np.zeros(len(words.pairs), np.int64), np.zeros(len(words.pairs), np.int64)
    for used, _ in counted:
        n = words.n_links[used]
        at = np.arange(n.sum()) + np.repeat(word_ends[used] - np.cumsum(n), n)
        found, places = words.links[at], np.arange(len(at))
        last[found] = places  # so that each pair counts where it stands last
        n_texts[found[last[found] == places]] += 1

    a, b = words.pairs >> PAIR_SHIFT, words.pairs & (1 << PAIR_SHIFT) - 1
    same = pair.same[a] == b
    whole = {"word_links": words.n_links, "links": words.links, "pairs": words.pairs, "pair_texts": n_texts * ~same,
             "same": a[same], "same_texts": n_texts[same]}
    lengths = [len(used) for used, _ in counted]
    sums = [total(x) for x in (words.n_a, words.n_b, words.n_groups, words.n_links)]
    columns = [pa.array(np.full(len(rows), block)), doc_ids, *map(pa.array, sums), pa.array(digests, pa.string()),
               *(list_column(np.concatenate([np.zeros(0, np.int64), *(c[i] for c in counted)]).astype(np.int32), lengths) for i in (0, 1))]
    first = [pa.array([x.astype(np.int64 if name == "pairs" else np.int32), *[None] * (len(rows) - 1)],
                      pa.list_(pa.int64() if name == "pairs" else pa.int32())) for name, x in whole.items()]
    return pa.RecordBatch.from_arrays([*columns, *first], [part.split()[0] for part in f"{ALIGNED},{BLOCK}".split(",")])


def file_bytes(spark: SparkSession, path: str) -> bytes:
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def token_links(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """Counts and links of the tokens that two tokenizers make of each text.

    ``docs`` has a long doc_id and a text; other columns are ignored. ``byte_level`` and ``pieces``
    are the contents of the two tokenizer files. Both encode a space and the text, without special
    tokens. Where tokens of both end at the same byte, a group ends; tokens that share a byte are
    linked. In how many texts of the corpus a pair of ids is linked is its count.

    Returns one row for each row of ``docs``: doc_id, n_a and n_b (tokens), n_groups, n_links,
    n_best (links whose pair has the highest count of all pairs with its id of A, ties included),
    count_sum (counts of all links) and groups_sha256 (of the ids as text, like ``1,2|7;5|8,9``).
    Null and empty texts, and those that the tokens do not give back byte for byte, have no tokens:
    their counts are 0 and the digest is ''.
    """
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast((byte_level, pieces))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        pair, block = tokenizer_pair(*files.value), TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= BLOCK_CHARS:
                    yield aligned_block(pair, block, pa.array(ids, pa.int64()), texts)
                    ids, texts, size, block = [], [], 0, block + 1
        if ids:
            yield aligned_block(pair, block, pa.array(ids, pa.int64()), texts)

    texts = stored(docs.select("doc_id", "text").mapInArrow(align, f"{ALIGNED}, {BLOCK}"))
    blocks = texts.where("pairs is not null")
    held = (blocks.select("block", F.explode(F.arrays_zip("pairs", "pair_texts")).alias("p")).where("p.pair_texts > 0")
            .select("block", F.col("p.pairs").alias("pair"), F.col("p.pair_texts").alias("n")))
    counts = stored(held.groupBy("pair").agg(F.sum("n").alias("count")))

    # One number for each id of A, whatever the corpus.
    n_same = np.zeros(1 << PAIR_SHIFT, np.int64)
    found = (blocks.select(F.explode(F.arrays_zip("same", "same_texts")).alias("p"))
             .groupBy("p.same").agg(F.sum("p.same_texts").alias("n")).toArrow())
    n_same[found["same"].to_numpy()] = found["n"].to_numpy()
    best = n_same.copy()
    found = counts.groupBy(F.shiftright("pair", PAIR_SHIFT).alias("a")).agg(F.max("count").alias("n")).toArrow()
    np.maximum.at(best, found["a"].to_numpy(), found["n"].to_numpy())
    vectors = spark.sparkContext.broadcast((n_same, best))

    def sum_up(texts: pa.Table, totals: pa.Table) -> pa.Table:
        """Link counts of a block's texts, from those of its words."""
        n_same, best = vectors.value
        whole = texts.filter(texts["pairs"].is_valid())
        word_links, links, pairs = (whole[c].combine_chunks().flatten().to_numpy() for c in ("word_links", "links", "pairs"))
        a = pairs >> PAIR_SHIFT
        count = n_same[a]
        count[np.searchsorted(pairs, totals["pair"].to_numpy())] = totals["count"].to_numpy()
        ends = np.cumsum(word_links)
        by_word = [np.diff(np.concatenate([[0], np.cumsum(x[links])])[np.concatenate([[0], ends])])
                   for x in (count == best[a], count)]
        words, times = (texts[c].combine_chunks() for c in ("words", "times"))
        bounds = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())])
        words, times = words.flatten().to_numpy(), times.flatten().to_numpy()
        sums = [np.diff(np.concatenate([[0], np.cumsum(x[words] * times)])[bounds]) for x in by_word]
        kept = texts.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
        return kept.append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))

    totals = held.join(counts, "pair").select(F.col("block").alias("of_block"), "pair", "count")
    return (texts.groupBy("block").cogroup(totals.groupBy("of_block"))
            .applyInArrow(sum_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,"
                                  " n_best long, count_sum long")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
