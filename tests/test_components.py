"""Building blocks: typed scans, keyed updates, the outbox, delivery transports, the as-of
join, the risk model's held-out accuracy, and the physical plans of the main jobs."""

from __future__ import annotations

import os
import time
import urllib.error
from datetime import datetime

import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from caseflow.operators.asof import asof_latest
from caseflow.operators.relational import keyed_update
from caseflow.plans import dispatch, risk, summary
from caseflow.sources import transport as tx
from caseflow.sources.store import TableStore
from caseflow.sources.tables import CASES, CaseTables, SchemaMismatch, table_scan
from conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_rejects_a_mistyped_file(spark, scratch):
    path = os.path.join(scratch, "cases.parquet")
    spark.createDataFrame([(1, "C1")], "id int, voc_no string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        table_scan(spark, path, CASES)


def test_scan_keeps_declared_types(spark):
    df = CaseTables(spark, data_dir("sf0.001")).cases
    assert df.schema == CASES
    assert df.count() == len(pd.read_parquet(f"{data_dir('sf0.001')}/cases.parquet"))


def test_keyed_update_overwrites_with_null_and_rejects_unknown_keys(spark):
    table = spark.createDataFrame([("a", "x", 1), ("b", "y", 2)], "id string, s string, n int")
    changes = spark.createDataFrame([("a", None), ("zz", "q")], "id string, s string")
    updated, rejects = keyed_update(table, changes, "id", ["s"])
    assert sorted(map(tuple, updated.collect())) == [("a", None, 1), ("b", "y", 2)]
    assert [r.id for r in rejects.collect()] == ["zz"]


def test_outbox_replaces_only_the_batch_written(spark, scratch):
    store = TableStore(spark, scratch)
    picked = spark.createDataFrame([("i1", "C1"), ("i2", "C2")], "id string, voc_no string")
    dispatch.outbox_append(picked, store, batch_id=1)
    dispatch.outbox_append(picked.limit(1), store, batch_id=2)
    again = dispatch.outbox_append(picked, store, batch_id=1)
    assert again.count() == 2
    everything = store.read("outbox")
    assert sorted((r.batch_id, r.voc_master_id) for r in everything.collect()) == [
        (1, "i1"), (1, "i2"), (2, "i1")]


class FakeResponse:
    def __init__(self, status):
        self.status = status

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_http_receiver_posts_xml_with_timeout_and_key():
    seen = []

    def opener(request, timeout):
        seen.append((request.get_header("Content-type"), request.get_header("Idempotency-key"),
                     request.data, timeout, request.get_method()))
        if request.get_header("Idempotency-key") == "k2":
            raise urllib.error.HTTPError(request.full_url, 503, "busy", {}, None)
        if request.get_header("Idempotency-key") == "k3":
            raise ConnectionResetError("reset")
        return FakeResponse(204)

    receiver = tx.HttpReceiver("http://receiver.invalid/soap", timeout_s=5, opener=opener)
    answers = receiver.answer(pd.DataFrame({"idempotency_key": ["k1", "k2", "k3"],
                                            "envelope": ["<a/>", "<b/>", "<c/>"]}))
    assert list(answers["http_status"].astype(object).where(answers["http_status"].notna(), None)) \
        == [204, 503, None]
    assert answers["error"][2].startswith("ConnectionResetError")
    assert seen[0] == ("text/xml; charset=utf-8", "k1", b"<a/>", 5, "POST")
    with pytest.raises(ValueError):
        tx.HttpReceiver("", timeout_s=5)
    with pytest.raises(ValueError):
        tx.HttpReceiver("http://receiver.invalid", timeout_s=0)


def test_paced_delivery_spaces_requests(spark):
    rows = spark.createDataFrame(
        [(f"c{i}", "<x/>", f"c{i}", 200, None, None, True) for i in range(4)],
        f"id string, envelope string, idempotency_key string, {tx.RECORDED_STATUS} int, "
        f"{tx.RECORDED_ERROR} string, {tx.RECORDED_FINISHED} timestamp_ntz, "
        f"{tx.RECORDED_PRESENT} boolean")
    started = time.monotonic()
    out = tx.deliver(rows, tx.RecordedReceiver(), ["id"], partitions=1, min_interval_s=0.3).collect()
    assert time.monotonic() - started >= 0.9
    assert sorted(r.http_status for r in out) == [200] * 4


def test_asof_latest_matches_a_scan(spark):
    left = spark.createDataFrame(
        [(1, "k", datetime(2024, 1, 5)), (2, "k", datetime(2024, 3, 1)), (3, "k", datetime(2023, 1, 1)),
         (4, "j", datetime(2024, 2, 1)), (5, None, datetime(2024, 2, 1))],
        "_left_id long, key string, t timestamp_ntz")
    right = spark.createDataFrame(
        [("k", datetime(2024, 1, 5), "a", 1.0), ("k", datetime(2024, 1, 5), "b", 2.0),
         ("k", datetime(2024, 1, 20), "c", 3.0), ("j", datetime(2024, 2, 2), "d", 4.0)],
        "key string, rt timestamp_ntz, rid string, v double")
    got = {r._left_id: (r.asof.rid if r.asof else None)
           for r in asof_latest(left, right, "key", "t", "rt", ["rid"], ["v"]).collect()}
    assert got == {1: "b", 2: "c", 3: None, 4: None, 5: None}


def test_failure_risk_beats_chance_on_held_out_attempts(spark):
    tables = CaseTables(spark, data_dir("sf0.01"))
    scored = risk.delivery_failure_risk(tables)
    labelled = scored.join(risk.test_labels(tables), on="attempt_id")
    assert scored.count() == labelled.count() == risk.test_labels(tables).count()
    assert labelled.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(labelled)
    assert auc >= 0.60


def test_summary_plan_broadcasts_lookups_and_pushes_the_prefix(spark):
    df = summary.case_summary(CaseTables(spark, data_dir("sf0.001")))
    df.collect()
    text = plan_text(df)
    assert "BroadcastHashJoin" in text
    assert "StringStartsWith(voc_no,C)" in text
    assert not any(node in text for node in PYTHON_NODES)


def test_latest_note_window_limits_before_the_shuffle(spark):
    df = summary.case_payload(CaseTables(spark, data_dir("sf0.001")))
    logical = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in logical


@pytest.mark.parametrize("job", ["due_cases", "backlog_by_status", "work_item_triage",
                                 "orphan_audit", "column_rule_audit", "failure_streaks"])
def test_no_python_outside_delivery(spark, job):
    from caseflow import entrypoints as jobs
    df = getattr(jobs, job)(spark, data_dir("sf0.001"))
    df.collect()
    assert not any(node in plan_text(df) for node in PYTHON_NODES)


def test_insert_with_defaults_fills_only_omitted_columns(spark):
    from caseflow.operators.relational import NOW, UUID, NextId, insert_with_defaults
    table = spark.createDataFrame([(7, "a", "x", None, None)],
                                  "id long, name string, status string, token string, "
                                  "created_at timestamp_ntz")
    rows = spark.createDataFrame([(2, None, "given"), (1, "b", None)],
                                 "seq long, name string, status string")
    defaults = {"id": NextId(["seq"]), "status": "PENDING", "token": UUID, "created_at": NOW}
    out = insert_with_defaults(table, rows, defaults, datetime(2026, 1, 1))
    got = sorted(out.collect(), key=lambda r: r.id)
    # Given columns stay as given (an explicit null included); ids follow the largest.
    assert [(r.id, r.name, r.status) for r in got] == [(8, "b", None), (9, None, "given")]
    assert all(len(r.token) == 36 and r.created_at == datetime(2026, 1, 1) for r in got)
    assert out.columns == table.columns


def test_referential_delete_rules(spark):
    from caseflow.operators.quality import referential_delete
    child = spark.createDataFrame([("c1", "p1"), ("c2", "p2"), ("c3", None), ("c4", "p9")],
                                  "id string, parent string")
    deleted = spark.createDataFrame([("p1",), ("p2",)], "id string")
    assert sorted(r.id for r in referential_delete(child, deleted, "parent", "cascade").collect()) \
        == ["c3", "c4"]
    cleared = {r.id: r.parent for r in referential_delete(child, deleted, "parent", "set_null").collect()}
    assert cleared == {"c1": None, "c2": None, "c3": None, "c4": "p9"}
    blocked = {r.id: r.refs for r in referential_delete(child, deleted, "parent", "restrict").collect()}
    assert blocked == {"p1": 1, "p2": 1}
    with pytest.raises(ValueError):
        referential_delete(child, deleted, "parent", "ignore")


def test_store_keeps_earlier_versions_and_reads_the_latest(spark, scratch):
    first = TableStore(spark, scratch)
    earlier = first.write("t", spark.range(3))
    first.write("t", spark.range(5))
    assert first.read("t").count() == 5
    other = TableStore(spark, scratch)
    other.write("t", other.read("t").where("id > 0"))
    assert first.read("t").count() == 4
    assert earlier.count() == 3


def test_lookup_by_key_flags_missing_rows(spark):
    from caseflow.operators.relational import lookup_by_key
    keys = spark.createDataFrame([("a",), ("zz",), ("a",)], "k string")
    table = spark.createDataFrame([("a", 1), ("b", 2)], "id string, v int")
    got = sorted((r.k, r.v, r.found) for r in lookup_by_key(keys, table, "k", "id").collect())
    assert got == [("a", 1, True), ("a", 1, True), ("zz", None, False)]


def test_payload_decoding_is_strict_about_objects(spark):
    from caseflow.functions.messages import payload_problem, with_decoded
    # Queue payloads made up for the test, including broken and non-object texts.
    texts = ['{"vocMasterId":"ABCDEF01-2345-6789-ABCD-EF0123456789","vocNo":"C1"}',
             ' {"vocMasterId":"abcdef01-2345-6789-abcd-ef0123456789"} \n',
             '{"vocMasterId":"abcdef01-2345-6789-abcd-ef0123456789"} trailing',
             '{"vocMasterId":123}', '{"vocMasterId":null}', '{"vocMasterId":""}',
             '[{"vocMasterId":"x"}]', '"text"', '{"vocMasterId":" abcdef01-2345-6789-abcd-ef0123456789"}',
             '{"vocMasterId":"abc', None]
    df = with_decoded(spark.createDataFrame([(t,) for t in texts], "payload string"))
    got = [(r.parse_ok, r.case_id, r.problem) for r in df.select(
        "_d.parse_ok", "_d.case_id", payload_problem(F.col("_d")).alias("problem")).collect()]
    uid = "abcdef01-2345-6789-abcd-ef0123456789"
    assert got == [(True, uid, None), (True, uid, None), (False, None, "invalid"),
                   (True, None, "malformed"), (True, None, "invalid"), (True, None, "invalid"),
                   (False, None, "invalid"), (False, None, "invalid"),
                   (True, None, "malformed"), (False, None, "invalid"), (False, None, "invalid")]


def test_json_messages_round_trip_on_events(spark):
    from caseflow.functions.messages import decode_json, encode_json
    events = CaseTables(spark, data_dir("odd")).events
    encoded = events.select("event_id", encode_json(
        {"user": "user_id", "type": "event_type", "value": "value"}).alias("m"))
    decoded = encoded.select("event_id", decode_json("m", "user BIGINT, type STRING, value DOUBLE")
                             .alias("d"))
    back = decoded.select("event_id", F.col("d.user").alias("user_id"),
                          F.col("d.type").alias("event_type"), F.col("d.value").alias("value"))
    original = events.select("event_id", "user_id", "event_type", "value")
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_dispatch_head_is_a_top_k(spark):
    from caseflow.plans.dispatch import due_selection
    due = due_selection(CaseTables(spark, data_dir("sf0.001")).cases)
    head = due.select("id", "updated_at").orderBy("updated_at", "id").limit(5)
    head.collect()
    assert "TakeOrderedAndProject" in plan_text(head)


@pytest.mark.parametrize("partitions", ["3", "11"])
def test_summary_does_not_depend_on_partitioning(spark, partitions):
    tables = CaseTables(spark, data_dir("odd"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    expected = sorted(map(tuple, summary.case_summary(tables).collect()), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = sorted(map(tuple, summary.case_summary(tables).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert got == expected


def test_payload_ends_with_its_object(spark):
    from caseflow.functions.messages import with_decoded
    # Payloads made up for the test: text behind the object, closed arrays, a repeated key.
    texts = {'{"a":1} {}': False, '{"a":1}}': False, '{"a":1},{"b":2}': False, '{"a":1}]': False, '{"a":1,"a":2}': True, "{}": True}
    df = with_decoded(spark.createDataFrame([(t,) for t in texts], "payload string"))
    assert {r.payload: r.parse_ok for r in df.select("payload", "_d.parse_ok").collect()} == texts


def test_created_jobs_keep_all_columns(spark):
    from caseflow import entrypoints
    from conftest import data_dir
    from caseflow.session import checkpoint_root
    import glob
    known = set(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/**/jobs", recursive=True))
    entrypoints.job_create(spark, data_dir("sf0.001")).count()
    (written,) = set(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/**/jobs", recursive=True)) - known
    table = TableStore(spark, os.path.dirname(written)).read("jobs")
    assert "updated_at" in table.columns and not table.where("updated_at is null").count()
