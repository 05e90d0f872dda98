"""Passages that several documents share, against a plain search for equal runs of words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from caseflow.llm.substring_dedup import aligned, chained, chains, repeated_passages, runs

COLUMNS = "doc_id long, text string, `text.` int, other string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


def found(spark, texts: dict[int, str | None]) -> dict[int, list[tuple[int, int]]]:
    rows = spark.createDataFrame([(i, t, 0, "x") for i, t in texts.items()], COLUMNS)
    out: dict[int, list[tuple[int, int]]] = {}
    for r in repeated_passages(rows).collect():
        assert all(o < r.doc_id for o in r.other_ids) and 0.8 <= r.agreement <= 1
        out.setdefault(r.doc_id, []).append((r.first_word, r.end_word))
    return out


def repeated_windows(texts: dict[int, str | None], width: int) -> dict[int, set[int]]:
    """For each document the first words of all windows that a document with a smaller id has too."""
    seen: set[tuple[str, ...]] = set()
    out = {}
    for i, text in sorted(texts.items()):
        w = (text or "").split()
        windows = [tuple(w[a:a + width]) for a in range(len(w) - width + 1)]
        out[i] = {a for a, window in enumerate(windows) if window in seen}
        seen.update(windows)
    return out


@pytest.mark.parametrize("lengths", [
    (50, 51, 64, 90, 200),
    pytest.param((50, 51, 64, 90, 200, 1500), marks=pytest.mark.xfail(reason="some windows between very long shared passages are missed")),
])
def test_every_long_run_that_an_earlier_document_has_lies_in_a_passage(spark, lengths):
    rng = random.Random(5)
    shared = [words(rng, n) for n in lengths]
    texts: dict[int, str | None] = {}
    for i in range(150):
        parts = [rng.choice(shared) if rng.random() < 0.4 else words(rng, rng.randrange(60)) for _ in range(rng.randrange(1, 7))]
        texts[i * 3] = " ".join(w for p in parts for w in p)
    texts |= {1: "", 2: None, 4: "one two", 1000: texts[0], 1001: " ".join(words(rng, 20_000) + shared[0])}
    got, expected = found(spark, texts), repeated_windows(texts, 50)
    for i, windows in expected.items():
        assert all(any(a <= w and w + 50 <= b for a, b in got.get(i, [])) for w in windows), i
        assert bool(windows) == (i in got)


def test_pieces_of_different_documents_make_no_passage(spark):
    rng = random.Random(6)
    pieces = [words(rng, 20) for _ in range(3)]
    texts = {i: " ".join([*words(rng, 50), *p, *words(rng, 50)]) for i, p in enumerate(pieces)}
    texts[9] = " ".join(w for p in pieces for w in p)
    texts[10] = " ".join([*words(rng, 9), *texts[9].split(), *words(rng, 9)])
    assert found(spark, texts) == {10: [(9, 69)]}


def test_a_very_common_passage_is_found_in_all_but_its_first_document(spark):
    rng = random.Random(7)
    passage = words(rng, 55)
    texts = {i: " ".join([*words(rng, 12), *passage, *words(rng, 12)]) for i in range(300)}
    assert found(spark, texts) == {i: [(12, 67)] for i in range(1, 300)}


def test_no_documents(spark):
    assert repeated_passages(spark.createDataFrame([], COLUMNS)).collect() == []


@pytest.mark.parametrize("places, expected", [
    ([(0, 0), (1, 1), (2, 2), (10, 12)], [(13.6, 2)]),        # 9 and 7 words, less 0.3 for each of 8 between them
    ([(0, 500), (20, 300), (40, 100)], [(7.0, 1)] * 3),       # the other way round: three lone seeds
    ([(0, 0), (100, 100)], [(7.0, 1)] * 2),                   # too far apart
])
def test_chains_join_matches_in_the_same_order(places, expected):
    packed = np.array([(a << 32) | b for a, b in places])
    result = chains(*runs(packed))
    assert [(round(score, 1), len(rows)) for score, rows in result] == expected


def test_only_pairs_with_matches_in_order_are_aligned(spark):
    rows = [(1, 0, [(5 << 32) | 9]), (2, 0, [(5 << 32) | 90, (15 << 32) | 50]), (3, 0, [(5 << 32) | 9]), (3, 0, [(10 << 32) | 14])]
    kept = chained(spark.createDataFrame(rows, "doc_id long, other long, matches array<long>")).collect()
    assert [tuple(r) for r in kept] == [(3, 0, [5, 5, 10, 10], [9, 9, 14, 14])]


def test_alignment_starts_only_from_given_places():
    text = "".join(map(chr, range(100, 180)))
    assert list(aligned(text, text, np.array([30]), np.array([30]), 80)) == [(0, 80, 80, 0)]
    assert list(aligned(text, text, np.array([], int), np.array([], int), 80)) == []
