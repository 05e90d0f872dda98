"""Byte-level BPE from a rank file: texts to token ids and back.

The bytes of a piece are read as Latin-1 characters, so that the trie of an Aho-Corasick
automaton over the vocabulary gives the longest match. From the left the longest token is taken;
when two neighbours are not what the merges would give for their joined bytes, the search
backtracks to a shorter one. Each position is given up at most once, and the answers for
pairs and words are remembered, so the work grows linearly with the text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from caseflow.llm.words import slices

# How this vocabulary's texts are split before merging: English clitics, letters, digits, other
# signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 400_000
NO_RANK = 1 << 40
# A single space between other characters always begins a new match of the pattern. Texts
# without any of these pairs have no other spaces, except at their ends.
CUT = re.compile(r"(?<=\S) (?=\S)")
SPACE_PAIRS = [pair for c in map(chr, range(0x3001)) if c.isspace() for pair in {f" {c}", f"{c} "}]


class Remembered(dict):
    """Answers of a function, worked out on first use. Holds up to twice REMEMBERED of them:
    when the newer half is full, it replaces the older one, and what is used again stays."""

    def __init__(self, answer):
        super().__init__()
        self.answer, self.older = answer, {}

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.answer(key)
        self[key] = value
        return value


class ByteBpe:
    """Encoder and decoder for lines of a rank file: a token in base64 and its rank."""

    def __init__(self, rank_lines: str):
        pairs = [line.split() for line in rank_lines.splitlines() if line.strip()]
        self.ranks = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in pairs}
        by_rank = {rank: token.encode("latin-1") for token, rank in self.ranks.items()}
        lengths = [len(by_rank.get(rank, b"")) for rank in range(max(by_rank) + 1)]
        self.token_bytes = np.frombuffer(b"".join(by_rank[rank] for rank in sorted(by_rank)), np.uint8)
        self.token_lengths = np.array(lengths)
        self.token_starts = np.cumsum(lengths) - lengths
        self.longest_token = max(lengths)
        self.id_bytes = {token: rank.to_bytes(4, "little") for token, rank in self.ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token in self.ranks:
            self.automaton.add_word(token, token)
        self.split = regex.compile(SPLIT_PATTERN)
        self.halves = Remembered(lambda token: self.merged(token, self.ranks[token]))
        self.compatible = Remembered(lambda pair: self.stay_apart(*pair))
        self.parts = Remembered(self.encode_part)

    def merged(self, text: str, below: int = NO_RANK) -> list[str]:
        """The tokens of a short text by the merges themselves: the lowest rank first, up to a rank."""
        parts = list(text)
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, NO_RANK), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether the merges leave these neighbours as they are.

        Goes back in time from the finished tokens, undoing the later merge of the two that touch
        the border, and looks whether a merge across it would have come before.
        """
        until = NO_RANK
        while self.ranks.get(left + right, NO_RANK) >= until:
            if len(left) == len(right) == 1:
                return True
            if len(right) == 1 or len(left) > 1 and self.ranks[left] > self.ranks[right]:
                until, left = self.ranks[left], self.halves[left][1]
            else:
                until, right = self.ranks[right] + 1, self.halves[right][0]
        return False

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one piece, as little-endian unsigned 32-bit integers."""
        text = piece.encode().decode("latin-1")
        ids, compatible = self.id_bytes, self.compatible
        if text in ids:
            return ids[text]
        taken: list[str] = []
        closed: set[int] = set()
        at, length = 0, self.longest(text, 0)
        while at < len(text):
            token = text[at:at + length]
            if length and (token not in ids or at + length in closed or taken and not compatible[taken[-1], token]):
                length -= 1
            elif length:
                taken.append(token)
                at += length
                length = self.longest(text, at)
            else:
                # Nothing fits here after what was taken, so no path may come through this position.
                closed.add(at)
                length = len(taken.pop())
                at -= length
                length -= 1
        return b"".join([ids[token] for token in taken])

    def longest(self, text: str, at: int) -> int:
        """The length of the longest path of the automaton that the text follows from here on."""
        return self.automaton.longest_prefix(text[at:at + self.longest_token])

    def encode_part(self, part: str) -> bytes:
        return b"".join(map(self.encode_piece, self.split.findall(part)))

    def encode(self, text: str) -> bytes:
        spaced = text[-1:] == " " or any(pair in text for pair in SPACE_PAIRS)
        first, *others = CUT.split(text) if spaced or text[:1] == " " else text.split(" ")
        return self.parts[first] + b"".join([self.parts[" " + part] for part in others])

    def decode(self, ids: bytes) -> bytes:
        tokens = np.frombuffer(ids, "<u4").astype(np.int64)
        starts, lengths = self.token_starts[tokens], self.token_lengths[tokens]
        places = np.cumsum(lengths) - lengths
        return self.token_bytes[np.repeat(starts - places, lengths) + np.arange(lengths.sum())].tobytes()


def read_ranks(docs: DataFrame, path: str) -> str:
    """The text of a rank file. A vocabulary is a small file of fixed size, so it may go to every task."""
    return docs.sparkSession.read.text(path, wholetext=True).first()[0]


def encoded(docs: DataFrame, ranks: str) -> DataFrame:
    """``docs`` with two more columns: ``ids``, the token ids as little-endian unsigned 32-bit
    integers, and ``decoded``, the bytes that these ids stand for.

    ``ranks`` is the text of a rank file. Null and empty texts have no ids. Special tokens are
    ordinary text. Columns of ``docs`` with these two names are replaced.
    """
    docs = docs.drop("ids", "decoded")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(shared.value)
        for part in slices(batches):
            ids = [bpe.encode(text or "") for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.binary())],
                [*part.schema.names, "ids", "decoded"])
    return docs.mapInArrow(encode, T.StructType([
        *docs.schema.fields, T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.BinaryType())]))
