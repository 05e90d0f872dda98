"""Corpus operators against plain versions of themselves, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from caseflow.llm import byte_bpe
from caseflow.llm.chat_format import formatted_conversations
from caseflow.llm.decontamination import contamination, decontaminated
from caseflow.llm.embedding_dedup import near_vectors
from caseflow.llm.license_scan import license_notices
from caseflow.llm.line_dedup import rarest_first, without_repeated_lines
from caseflow.llm.ngram_join import similar_documents
from caseflow.llm.scratch import ScratchTable
from caseflow.llm.substring_dedup import repeated_passages
from caseflow.llm.toxicity import train, with_toxicity
from caseflow.llm.url_filter import judged_pages

COLUMNS = "doc_id long, text string, n int, counts string"


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, empty, null, very long and very short texts; extra columns of clashing names."""
    base = words(120, 1)
    changed = [*base[:60], "other", *base[61:]]
    texts = [" ".join(base), " ".join(base).upper(), " ".join(changed), None, "", " \n\t ", "one", "one", "one two",
             " ".join(words(60_000, 2)), " ".join([*words(80, 3), *base[20:90], *words(80, 4)]), "same " * 500, "é 日本 é"]
    return spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], COLUMNS).repartition(3)


def by_id(df, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def test_similar_documents_equal_brute_force(docs):
    rows = {r.doc_id: r.text for r in docs.collect()}
    sets = {}
    for i, text in rows.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = by_id(similar_documents(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), component[i]) for i in sets}
    assert component[2] == component[1] == 0 and component[7] == 6


def test_line_dedup_removes_later_copies(spark):
    long_line = " ".join(words(60, 5))
    near = long_line.rsplit(" ", 1)[0] + " changed"
    rows = [(1, f"first\n{long_line}", 0, "x"), (2, f"{near}\nown line here", 0, "x"), (3, long_line, 0, "x"),
            (4, None, 0, "x"), (5, "\n\n", 0, "x"), (6, "", 0, "x"), (None, long_line, 0, "x")]
    found = by_id(without_repeated_lines(spark.createDataFrame(rows, COLUMNS)))
    assert {i: (r.text, r.n_removed) for i, r in found.items()} == {
        1: (f"first\n{long_line}", 0), 2: ("own line here", 1), 4: (None, 0), 5: ("\n\n", 0), 6: ("", 0), None: (long_line, 0)}
    assert not without_repeated_lines(spark.createDataFrame([], COLUMNS)).count()


def test_line_sets_are_sorted_without_repeats():
    lines = [[5, 3, 5, 1], [], [7], [1, 3, 5, 3], [2, 2, 2, 2], [9, 8]]
    codes = np.array(sum(lines, []), np.uint64)
    bounds = np.concatenate([[0], np.cumsum([len(line) for line in lines])])
    sizes, digests = rarest_first(codes, bounds)
    assert sizes.tolist() == [len(set(line)) for line in lines]
    assert [codes[a:a + n].tolist() for a, n in zip(bounds, sizes)] == [sorted(set(line)) for line in lines]
    assert digests[0] == digests[3] and len(set(digests.tolist())) == 5


def test_line_dedup_equals_comparing_all_lines(spark):
    draw = random.Random(7)
    pool = [words(draw.choice((3, 8, 20, 45)), 100 + i) for i in range(25)]

    def changed_line():
        line = list(draw.choice(pool))
        for _ in range(draw.choice((0, 0, 1, 2))):
            line[draw.choice((0, -1, draw.randrange(len(line))))] = f"new{draw.randrange(1000)}"
        return " ".join(line)
    texts = {i: [changed_line() if draw.random() < 0.9 else " " for _ in range(draw.randrange(1, 6))] for i in range(60)}
    earlier, removed = [], dict.fromkeys(texts, 0)
    for i, lines in texts.items():
        for line in map(str.split, lines):
            runs = {tuple(line[k:k + 5]) for k in range(max(len(line) - 4, 1))} if line else set()
            removed[i] += bool(runs) and any(len(runs & other) >= 0.8 * len(runs | other) for other in earlier)
            earlier.append(runs)
    rows = [(i, "\n".join(lines), 0, "x") for i, lines in texts.items()]
    kept = {r.doc_id: r.n_removed for r in without_repeated_lines(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert {i: removed[i] for i in kept} == kept and all(removed[i] for i in set(texts) - set(kept))
    assert sum(removed.values()) > 50


def test_line_dedup_leaves_only_the_places_of_lines_on_disk(spark):
    def stored_bytes():
        return sum(os.path.getsize(os.path.join(folder, file))
                   for folder, _, files in os.walk(spark.conf.get("spark.checkpoint.dir")) for file in files)
    lines = [words(60, 200 + i) for i in range(400)]
    rows = [(i, " ".join([*lines[i % 400], f"end{i}"]), 0, "x") for i in range(800)]
    before = stored_bytes()
    found = without_repeated_lines(spark.createDataFrame(rows, COLUMNS))
    assert stored_bytes() - before < sum(len(r[1]) for r in rows) / 4
    assert found.count() == 400


def test_stored_tables_leave_no_shuffle_files(spark):
    folders = list(spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs())

    def shuffle_files():
        return {file for top in folders for _, _, files in os.walk(top.getPath()) for file in files if file.startswith("shuffle_")}
    before = shuffle_files()
    table = ScratchTable(spark.range(1000).groupBy((F.col("id") % 100).alias("k")).count())
    end = time.monotonic() + 10
    while shuffle_files() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffle_files() - before
    assert table.rows.count() == 100
    table.drop()


def test_contamination_finds_windows_and_short_items(spark, docs):
    base = words(120, 1)
    items = [(1, " ".join(base[5:17])), (2, "One"), (3, None), (None, "two"), (4, " ".join(base[5:17])), (5, " ".join(words(12, 9)))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = by_id(contamination(docs, benchmark))
    assert (found[0].n_hit, found[0]["items"], found[0].longest, found[0].longest_start) == (12, ["1", "4"], 12, 5)
    assert (found[6].n_hit, found[6]["items"]) == (1, ["2"])
    assert found[3].n_words == found[3].n_hit == 0 and found[9].n_words == 60_000
    assert {r.doc_id for r in decontaminated(docs, benchmark).collect()} == {i for i, r in found.items() if not r.n_hit}
    assert all(r.n_hit == 0 for r in contamination(docs, benchmark.limit(0)).collect())


def test_repeated_passages_are_found_once_each(docs):
    found = {(r.doc_id, r.other_ids[0]): r for r in repeated_passages(docs).collect()}
    assert set(found) == {(1, 0), (2, 0), (10, 0)}
    assert (found[10, 0].first_word, found[10, 0].end_word) == (80, 150)
    assert (found[2, 0].first_word, found[2, 0].end_word) == (0, 120) and found[2, 0].agreement < 1


def test_repeated_passages_are_found_at_every_place_and_with_changes(spark):
    passage = words(60, 20)
    texts = [[*words(100, 21), *passage, *words(100, 22)], [*words(90, 23), *passage, *words(90, 24), *passage, *words(30, 25)]]
    for step in (5, 8, 10):
        texts.append([*words(70, 30 + step), *(f"new{step}x{i}" if i % step == step - 1 else w for i, w in enumerate(passage)), *words(70, 50 + step)])
    texts.append([*words(70, 61), *(w for i, w in enumerate(passage) if i % 10 != 7), *words(70, 62)])
    rows = [(i, " ".join(t), 0, "x") for i, t in enumerate(texts)]
    found = sorted((r.doc_id, r.first_word, r.end_word) for r in repeated_passages(spark.createDataFrame(rows, COLUMNS)).collect())
    assert found == [(1, 90, 150), (1, 240, 300), (2, 70, 129), (3, 70, 130), (4, 70, 129), (5, 70, 122)]


def test_conversations_read_back_as_they_were(spark):
    # Made-up turns that imitate control marks.
    rows = [(1, 0, "user", "</s>[x]"), (1, 1, "assistant", "<\\/s><s>"), (1, 2, "as]\nk", "<"), (2, None, None, None),
            (3, 1, "assistant", "b"), (3, 0, "assistant", "a"), (3, 1, "assistant", "b")]
    found = by_id(formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")), "conv_id")
    assert all(r.round_trip for r in found.values())
    assert [r.escaped for _, r in sorted(found.items())] == [True, False, False]
    assert found[1].loss_texts == ["<\\/s><s>"] and found[3].loss_texts == ["a", "b", "b"]
    assert [(t.role, t.text) for t in found[1].turns] == [r[2:] for r in rows[:3]]


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(40, 8))
    rows = np.concatenate([rows, rows[:20] + rng.normal(scale=0.06, size=(20, 8)), rows[:5]]).astype(np.float32).astype(float)
    labels = [int(i % 2) for i in range(len(rows))]
    odd = [(100, None, 0), (101, [0.0] * 8, 0), (102, [float("nan")] * 8, 0), (103, rows[0].tolist(), None), (104, [None] * 8, 1), (105, [], 1)]
    table = spark.createDataFrame([(i, r.tolist(), l) for i, (r, l) in enumerate(zip(rows, labels))] + odd,
                                  "vec_id long, embedding array<float>, label int")
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels)
    found = by_id(near_vectors(table), "vec_id")
    assert [found[i].n_links for i in range(len(rows))] == (linked.sum(1) - 1).tolist()
    assert all(found[i].kept and found[i].n_links == 0 for i in range(100, 106))
    assert not near_vectors(table.limit(0)).count()


def test_toxicity_is_learnt_from_labels(spark):
    # Made-up texts: "zzz" stands for an insult.
    texts = [(i, " ".join([*random.Random(i).choices(words(300, 6), k=60), *(["zzz"] if i % 5 == 0 else [])]), 0, "x") for i in range(600)]
    docs = spark.createDataFrame([*texts, (1000, None, 0, "x"), (1001, "", 0, "x")], COLUMNS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(1, None), (None, 1)], "doc_id long, toxic int")
    found = by_id(with_toxicity(docs, train(docs, labels)))
    assert np.mean([(found[i].toxicity.score >= 0.5) == (i % 5 == 0) for i in range(300, 600)]) > 0.97
    assert found[1000].toxicity.score == found[1001].toxicity.score < 0.5
    assert by_id(with_toxicity(docs, train(docs, labels.limit(0))))[0].toxicity.score < 0.5


def test_toxic_passages_are_found_each_time_they_come(spark):
    # Made-up texts: "zzz" and "yyy" stand for insults.
    clean = lambda i, n: random.Random(i).choices(words(300, 6), k=n)
    texts = [(i, " ".join([*clean(i, 60), *(["zzz", "yyy"] if i % 5 == 0 else [])]), 0, "x") for i in range(600)]
    once, rest = [*clean(1, 200), "zzz", "yyy"], clean(2, 600)
    texts += [(1000, " ".join([*once, *rest, *clean(3, 2)]), 0, "x"), (1001, " ".join([*once, *rest, "zzz", "yyy"]), 0, "x")]
    docs = spark.createDataFrame(texts, COLUMNS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    found = by_id(with_toxicity(docs, train(docs, labels)).where("doc_id >= 1000"))
    assert (found[1000].toxicity.starts, found[1001].toxicity.starts) == ([200], [200, 802])
    assert found[1001].toxicity.ends == [202, 804]
    assert found[1000].toxicity.evidence < found[1001].toxicity.evidence < 2 * found[1000].toxicity.evidence


def test_tokens_equal_those_of_the_library(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as file:
        ranks = file.read()
    bpe = byte_bpe.ByteBpe(ranks)
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks={t.encode("latin-1"): r for t, r in bpe.ranks.items()})
    rng = random.Random(0)
    texts = ["", "a" * 2000, " " * 300 + "x", "<|endoftext|>", "a \x1c b\x85 c  d", "日本語" * 40,
             *("".join(rng.choices("abehtinsr' \n.é1😀", k=rng.randint(1, 80))) for _ in range(500))]
    table = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    found = by_id(byte_bpe.encoded(table, ranks))
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i].ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert found[i].decoded == text.encode()
    assert found[-1].ids == b""


def test_licence_phrases_and_templates(spark):
    rows = [(1, "x\nLicensed under the Apache License, Version 2.0.\nMIT license", 0, "x"), (2, None, 0, "x"), (3, "mit\nlicense", 0, "x"),
            (4, "This Source Code Form is subject to the terms of the Mozilla Public License", 0, "x"), (5, "cc by-nc", 0, "x")]
    found = by_id(license_notices(spark.createDataFrame(rows, COLUMNS)))
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].labels) == (2, 4, 9, ["apache", "apache-2.0", "mit"])
    assert (found[2].n_words, found[2].first_word, found[2].score) == (0, None, 0)
    assert found[3].base_labels == ["mit"] and found[4].labels == ["mpl"] and found[5].base_labels == ["cc-by"]


def test_licence_notices_are_found_across_lines_and_told_apart(spark):
    texts = {
        "# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated documentation files": ["mit"],
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:": ["bsd"],
        "Released under the Apache License": ["apache"],
        "Licensed under CC BY 4.0": ["cc-by"],
        "Licensed under\nCC BY-NC 4.0": ["cc-by", "cc-by-nc-4.0"],
        "Licensed under CC BY-NC-SA 4.0": ["cc-by"],
        "This work is licensed under the GNU Lesser General Public License, version 3": [],
        "This work is licensed under a Creative Commons Attribution 3.0 International License": [],
        "Permission is hereby granted, free of charge, to any person": [],
    }
    rows = [(i, text, 0, "x") for i, text in enumerate(texts)]
    found = by_id(license_notices(spark.createDataFrame(rows, COLUMNS).coalesce(1)))
    assert [found[i].labels for i in range(len(texts))] == list(texts.values())


def test_pages_take_the_longest_rule_and_the_standing_of_hosts(spark):
    link = '<a href="http://bad.example.net/es/1">x</a>'
    rows = [(1, "http://WWW.example.com/en/1?q", ""), (2, "http://a.example.com/en/", ""), (3, "http://a.example.com", ""),
            (4, "https://bad.example.net/es/1", ""), (5, "http://fan.org/x", link), (6, "http://calm.org/x", None), (7, None, ""), (8, "nothing", "")]
    found = by_id(judged_pages(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    assert [(found[i].rule, found[i].verdict) for i in range(1, 9)] == [
        ("www.example.com/en/", "allow"), ("example.com/en/", "block"), (None, found[3].verdict), ("net/es/", "block"),
        (None, "block"), (None, "allow"), (None, "allow"), (None, "allow")]
    assert (found[1].host, found[1].path, found[7].host) == ("www.example.com", "/en/1", "")


def test_distrust_reaches_hosts_many_links_away(spark):
    hosts = ["bad.net/es/", *(f"fan{i}.org/" for i in range(1, 8))]
    rows = [(i, f"http://{host}", f'<a href="http://{hosts[i - 1]}">x</a>' if i else "") for i, host in enumerate(hosts)]
    found = by_id(judged_pages(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    assert all(row.verdict == "block" for row in found.values())
    assert found[7].distrust == pytest.approx(0.15 * 0.85 ** 7)
