"""Token alignment, text quality and hard negatives against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseflow.llm.hard_negatives import hard_negatives, hilbert_keys
from caseflow.llm.line_dedup import without_repeated_lines
from caseflow.llm.quality import train, with_quality
from caseflow.llm.token_alignment import TokenizerPair, token_links


@pytest.fixture(scope="module")
def tokenizer_files():
    folder = os.environ["TOKENIZER_DIR"]
    contents = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as file:
            contents.append(file.read())
    return contents


def aligned(pair, text):
    """Groups and links of a whole text, found by walking along both lists of tokens."""
    a, b = pair.a.encode(f" {text}", add_special_tokens=False).ids, pair.b.encode(text)
    if b"".join(pair.b_bytes[i] for i in b) != f" {text}".encode():
        return [], []
    groups, links, i, j, a_end, b_end = [([], [])], [], 0, 0, len(pair.a_bytes[a[0]]), len(pair.b_bytes[b[0]])
    while True:
        links.append((a[i], b[j]))
        a_done, b_done = a_end <= b_end, b_end <= a_end
        if a_done:
            groups[-1][0].append(a[i])
            i += 1
        if b_done:
            groups[-1][1].append(b[j])
            j += 1
        if i == len(a) and j == len(b):
            return groups, links
        if a_done and b_done:
            groups.append(([], []))
        a_end += len(pair.a_bytes[a[i]]) if a_done else 0
        b_end += len(pair.b_bytes[b[j]]) if b_done else 0


def test_token_links_equal_a_walk_along_whole_texts(spark, tokenizer_files):
    texts = ["The cat sat on the mat, the cat did.", None, "", " ", "  two  spaces\n\nand lines \t", "<|endoftext|> is <s> text </s>",
             "a ▁ b", "Grüße aus Zürich – 東京 🙂🙂", "don't 12345 aaa aaaa aaaaa", "the cat", "the cat", "x" * 3000, "the " * 2000, "\x00 \x85 é"]
    docs = spark.createDataFrame([(i, t, "kept out") for i, t in enumerate(texts)], "doc_id long, text string, block string").repartition(3)
    pair = TokenizerPair(*tokenizer_files)
    walked = {i: aligned(pair, t) if t else ([], []) for i, t in enumerate(texts)}
    assert walked[6] == ([], []) and walked[7][0]
    count = Counter(pair for _, links in walked.values() for pair in set(links))
    best = {}
    for (a, _), n in count.items():
        best[a] = max(best.get(a, 0), n)
    rows = token_links(docs, *tokenizer_files).collect()
    assert len(rows) == len(texts)
    for row in rows:
        groups, links = walked[row.doc_id]
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert row == (row.doc_id, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
                       sum(count[x] == best[x[0]] for x in links), sum(count[x] for x in links),
                       hashlib.sha256(text.encode()).hexdigest() if groups else "")


def test_token_links_of_no_texts(spark, tokenizer_files):
    assert token_links(spark.createDataFrame([], "doc_id long, text string"), *tokenizer_files).isEmpty()


def sentences(rng, n):
    words = ["river", "stone", "walks", "under", "quiet", "bridge", "morning", "carries", "letters", "seven", "garden", "slowly"]
    return [" ".join(rng.choice(words, rng.integers(20, 200))) + "." for _ in range(n)]


def test_quality_of_texts_that_were_not_learnt(spark):
    rng = np.random.default_rng(5)
    good, bad = sentences(rng, 300), [text.upper().replace(" ", "!! ") for text in sentences(rng, 300)]
    rows = [(i, text, i % 2, "old") for i, text in enumerate(x for pair in zip(bad, good) for x in pair)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, `a.b` string")
    model = train(docs, docs.select("doc_id", "quality"), usable=F.col("doc_id") % 5 != 0)
    odd = [(1000, None, 0, None), (1001, "", 0, None), (1002, "river " * 50_000, 0, "x")]
    found = with_quality(docs.unionByName(spark.createDataFrame(odd, docs.schema)), model).collect()
    assert len(found) == 603 and found[0]["a.b"] == "old"
    assert all(0 <= row.quality.score <= 1 for row in found)
    held = [(row.quality.score >= 0.5) == row.doc_id % 2 for row in found if row.doc_id % 5 == 0 and row.doc_id < 1000]
    assert sum(held) >= 0.95 * len(held)
    scores = {row.doc_id: row.quality.score for row in found}
    assert scores[1000] == scores[1001]


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1), (2, 1), (1, None)], 1.0), ([(1, 0), (9, 1)], 0.0)])
def test_quality_without_two_kinds_of_labels(spark, labels, score):
    docs = spark.createDataFrame([(1, "some words"), (2, "other words")], "doc_id long, text string")
    model = train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    assert [round(row.quality.score, 6) for row in with_quality(docs, model).collect()] == [score, score]
    assert with_quality(docs.where("false"), model).isEmpty()


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for dimensions, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
        keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
        walk = cells[sorted(range(len(keys)), key=keys.__getitem__)]
        assert len(set(keys)) == len(cells) and (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def plain_negatives(rows):
    found = []
    for anchor, a_label, a in rows:
        if anchor % 50:
            continue
        scored = sorted((-int(a @ x), i, label) for i, label, x in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == a_label][:5]:
            window = [(i, -s) for s, i, label in scored if label != a_label and 30 * -score <= 100 * -s <= 90 * -score][:10]
            found += [(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(window, 1)]
    return sorted(found)


def test_hard_negatives_equal_a_full_search(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 6))
    vectors = centres[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 6)) / 5
    vectors[500:800] = vectors[500]  # one vector many times, so that scores tie
    rows = [(i, int(rng.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors)]
    usable = [(i, label, np.floor(256 * np.array(v)).astype(int)) for i, label, v in rows]
    odd = [(3000, None, [1.0] * 6), (3050, 1, None), (3100, 1, [float("nan")] * 6), (3150, 1, [None] * 6), (3200, 1, [float("inf")] * 6),
           (3250, 7, [1.0] * 6)]
    usable.append((3250, 7, np.full(6, 256)))
    table = spark.createDataFrame([(*row, "x") for row in rows + odd], "vec_id long, label int, embedding array<double>, block string")
    got = hard_negatives(table, F.col("vec_id") % 50 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == plain_negatives(usable) != []


def test_no_vectors_have_no_negatives(spark):
    none = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives(none, F.col("vec_id") % 50 == 0).isEmpty()


def test_line_removal_keeps_columns_of_any_name(spark):
    line = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"{line}\nfirst", "a", "b"), (2, f"second\n{line}\nthird", "c", "d"), (3, line, "e", "f"), (4, None, "g", "h")],
                                 "doc_id long, text string, `lines_` string, `a.b` string")
    assert sorted(map(tuple, without_repeated_lines(docs).collect())) == [
        (1, f"{line}\nfirst", "a", "b", 0), (2, "second\nthird", "c", "d", 1), (4, None, "g", "h", 0)]
