"""Licence notices in texts: exact phrases, and runs of words that contain most words of a template.

The second part is an exact set-similarity join between all runs of words, also across line
breaks, and the templates. Template words are ordered by how often they occur in the whole corpus.
A run that holds at least the given share of a template holds one of its rarest few words, so only
runs with such a word are looked at, and of these only runs with enough words of the template. The
templates are a fixed, small set; every task has them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.words import LETTERS, codes_of, slices, span_codes, text_bytes, word_codes

# Phrases that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Opening sentences and usual notices of public licences, and their SPDX identifiers in lower case.
TEMPLATES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files": "mit",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3.0",
    "you can redistribute it and/or modify it under the terms of the GNU General Public License "
    "as published by the Free Software Foundation": "gpl",
    "Licensed under CC BY-NC 4.0": "cc-by-nc-4.0",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by-4.0",
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
}
# Words that tell one licence from another: a template that has some is found only with all of them.
TELLING = "apache mit associated gnu nc attribution mozilla 2 3 4"
# After a word of a licence's name, the words that make it another licence, unless the template has them too.
VARIANTS = {
    "gnu": "lesser library affero",
    "cc": "nc sa nd",
    "commons": "noncommercial commercial sharealike share noderivatives noderivs derivatives",
}


def code_set(text: str) -> np.ndarray:
    return np.unique(word_codes(pa.array([text]), LETTERS)[0])


def members(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """For each value its place in the sorted array ``among``, or -1."""
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return np.where(among[at] == values, at, -1)


def word_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of a sorted vocabulary occurs in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 1, np.int64)
        for part in slices(batches):
            total += np.bincount(members(word_codes(part.column("text"), LETTERS)[0], vocabulary) + 1,
                                 minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary))), pa.array(total[1:])], ["word", "n"])
    rows = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(len(vocabulary), np.int64)
    total[rows["word"]] = rows["n"]
    return total


@dataclass
class Template:
    """A template's words, from rare to frequent, as numbers in the vocabulary."""
    label: str
    words: np.ndarray
    telling: np.ndarray
    variants: np.ndarray
    needed: int
    longest: int


class TemplateJoin:
    """Templates as word sets, and the search for runs of words that contain enough of one."""

    def __init__(self, templates: Mapping[str, str], vocabulary: np.ndarray, counts: np.ndarray, percent: int):
        self.vocabulary, self.templates = vocabulary, []
        for text, label in templates.items():
            codes = code_set(text)
            words = members(codes, vocabulary)
            needed = -(-percent * len(words) // 100)
            variants = [code_set(others) for name, others in VARIANTS.items() if np.isin(code_set(name), codes).all()]
            variants = np.setdiff1d(np.concatenate([np.zeros(0, np.uint64), *variants]), codes)
            self.templates.append(Template(
                label, words[np.lexsort((words, counts[words]))], words[np.isin(codes, code_set(TELLING))],
                members(variants, vocabulary), needed, len(word_codes(pa.array([text]), LETTERS)[0]) * 100 // percent))

    def search(self, codes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, str, float]]:
        """Text, label and share for every run of words that contains enough of a template."""
        words = members(codes, self.vocabulary)
        at = np.flatnonzero(words >= 0)
        words = words[at]

        def places(wanted: np.ndarray) -> np.ndarray:
            table = np.zeros(len(self.vocabulary), bool)
            table[wanted] = True
            return at[table[words]]

        for template in self.templates:
            rare = places(template.words[:len(template.words) - template.needed + 1])
            if not len(rare):
                continue
            starts = places(template.words)  # the shortest run with the same words starts with one of them
            ends = np.minimum(starts + template.longest, bounds[np.searchsorted(bounds, starts, side="right")])
            variants = np.append(places(template.variants), len(codes))
            ends = np.minimum(ends, variants[np.searchsorted(variants, starts)])
            full = np.searchsorted(starts, ends) - np.arange(len(starts)) >= template.needed
            starts, ends = starts[full], ends[full]
            for some in (rare, *(places(word) for word in template.telling)):
                holds = np.searchsorted(some, starts) < np.searchsorted(some, ends)
                starts, ends = starts[holds], ends[holds]
            if not len(starts):
                continue
            shared = np.zeros(len(starts), np.int64)
            for word in template.words:
                own = places(word)
                shared += np.searchsorted(own, starts) < np.searchsorted(own, ends)
            found = shared >= template.needed
            texts = np.searchsorted(bounds, starts[found], side="right") - 1
            for text, n in zip(texts.tolist(), shared[found].tolist()):
                yield text, template.label, n / len(template.words)


def license_notices(docs: DataFrame, phrases: Mapping[str, str] = PHRASES,
                    templates: Mapping[str, str] = TEMPLATES, percent: int = 80) -> DataFrame:
    """Per document where licence phrases stand and which licences it states.

    ``docs`` has doc_id and text; other columns are ignored. Words are runs of letters and digits,
    A-Z in lower case; null and wordless texts have none. Returns doc_id, n_words, n_base (places
    where the words of a phrase stand in a row), first_word and last_word (the smallest and largest
    of these places, counted from 0, or null), base_labels and labels (those of the phrases, and
    with those of stated templates), and score: the largest share of a stated template, 1 with a
    phrase, else 0. A template is stated by words in a row that hold ``percent`` % of its distinct
    words and all that tell its licence from others, and no word of a variant of that licence. Of
    the words in a row, as many as the template has make at least ``percent`` %.
    """
    vocabulary = np.unique(np.concatenate([code_set(t) for t in [*templates, *VARIANTS.values()]]))
    join = TemplateJoin(templates, vocabulary, word_counts(docs, vocabulary), percent)
    wanted: dict[int, dict[int, str]] = {}
    for phrase, label in phrases.items():
        codes, bounds = word_codes(pa.array([phrase]), LETTERS)
        wanted.setdefault(len(codes), {})[int(span_codes(codes, bounds[:1], bounds[1:])[0])] = label

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = text_bytes(part.column("text"))
            codes, word_starts = codes_of(data, offsets, LETTERS)
            bounds = np.searchsorted(word_starts, offsets)
            places: list[list[int]] = [[] for _ in range(part.num_rows)]
            base: list[set[str]] = [set() for _ in places]
            added: list[set[str]] = [set() for _ in places]
            score = np.zeros(part.num_rows)
            for length, labels in wanted.items():
                starts = np.arange(max(len(codes) - length + 1, 0))
                runs = span_codes(codes, starts, starts + length)
                for at in np.flatnonzero(np.isin(runs, np.array(list(labels), np.uint64))).tolist():
                    text = int(np.searchsorted(bounds, at, side="right")) - 1
                    if at + length <= bounds[text + 1]:
                        places[text].append(at - int(bounds[text]))
                        base[text].add(labels[int(runs[at])])
                        score[text] = 1
            for text, label, share in join.search(codes, bounds):
                added[text].add(label)
                score[text] = max(score[text], share)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(np.diff(bounds)), pa.array([len(p) for p in places], pa.int64()),
                pa.array([min(p, default=None) for p in places], pa.int64()),
                pa.array([max(p, default=None) for p in places], pa.int64()),
                pa.array([sorted(b) for b in base], pa.list_(pa.string())),
                pa.array([sorted(b | a) for b, a in zip(base, added)], pa.list_(pa.string())), pa.array(score),
            ], ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
              "base_labels array<string>, labels array<string>, score double")
