"""Generated inputs: escaped envelopes parse back to their values, the prefix match follows
SQL LIKE rules, number parsing follows JavaScript's rules, and dense numbering does not
depend on how the rows are partitioned."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caseflow.functions.numbers import js_number_key
from caseflow.functions.predicates import like_pattern
from caseflow.functions.render import ENVELOPE_FIELDS, soap_envelope
from caseflow.operators.relational import dense_ids
from test_replays import js_number_key as expected_number_key

# Text that XML 1.0 can carry (carriage returns are normalised by parsers, so left out).
XML_TEXT = st.lists(st.characters(blacklist_categories=("Cs",), blacklist_characters="\r",
                                   min_codepoint=0x20, max_codepoint=0x2FFF)
                    | st.sampled_from(["\n", "\t", "&", "<", "]]>", ">", " "]),
                    max_size=20).map("".join)

SLOW = settings(max_examples=4, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(st.tuples(*[st.one_of(st.none(), XML_TEXT)] * 5), min_size=1, max_size=40))
def test_escaped_envelope_parses_back(spark, rows):
    fields = [field for _, field in ENVELOPE_FIELDS]
    df = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in fields))
    for out, source in zip(df.select(soap_envelope(escape=True).alias("e")).collect(), rows):
        body = ET.fromstring(out.e).find(".//VocData")
        for (element, _), value in zip(ENVELOPE_FIELDS, source):
            assert (body.find(element).text or "") == (value or "")


def like_expected(value: str, pattern: str) -> bool:
    """SQL LIKE with backslash escapes, as a regular expression."""
    out, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            out.append(re.escape(pattern[i + 1]))
            i += 2
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return re.fullmatch("".join(out), value, flags=re.DOTALL) is not None


@SLOW
@given(st.lists(st.tuples(st.text(alphabet="aC%_\\ ", max_size=4),
                          st.text(alphabet="aCc%_\\ ", max_size=6)), min_size=1, max_size=60))
def test_prefix_match_follows_like(spark, pairs):
    rows = [(value, like_pattern(prefix)) for prefix, value in pairs]
    df = spark.createDataFrame(rows, "value string, pattern string")
    got = [r.m for r in df.select(F.expr("value LIKE pattern").alias("m")).collect()]
    assert got == [like_expected(v, p) for v, p in rows]


@SLOW
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.eE+-xXabF \t", max_size=8)),
                min_size=1, max_size=60))
def test_number_parsing_follows_javascript(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.k for r in df.select(js_number_key("t").alias("k")).collect()]
    assert got == [expected_number_key(t) for t in texts]


@SLOW
@given(st.lists(st.integers(min_value=-10**6, max_value=10**6), min_size=1, max_size=200,
                unique=True), st.integers(min_value=1, max_value=7))
def test_dense_ids_do_not_depend_on_partitioning(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(parts)
    got = {r.v: r.id for r in dense_ids(df, [F.col("v")], start_after=10).collect()}
    assert got == {v: 10 + i + 1 for i, v in enumerate(sorted(values))}
