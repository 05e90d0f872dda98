"""Jobs that go on from what earlier jobs stored, also from a new process."""

from __future__ import annotations

import os
import shutil
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from caseflow.plans import dispatch, summary, worker
from caseflow.sources.store import KeyedTable, TableStore
from caseflow.sources.tables import SCHEMAS, CaseTables, SchemaMismatch, table_scan
from caseflow.streaming import jobs as streams
from conftest import data_dir

NOW = datetime(2027, 1, 1)


@pytest.fixture()
def tables(spark):
    return CaseTables(spark, data_dir("sf0.001"))


def collected(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_second_pass_sends_only_failures(spark, tables, scratch):
    state = dispatch.sync_cycle(tables, TableStore(spark, scratch), NOW)
    failed = {r.id for r in dispatch.due_selection(dispatch.current_cases(tables, TableStore(spark, scratch))).collect()}
    assert failed == {r.id for r in state.where("last_run_status = 'ERROR'").join(
        tables.cases.where("voc_no like 'C%'").select("id"), "id").collect()} != set()
    dispatch.sync_cycle(tables, TableStore(spark, scratch), NOW + timedelta(hours=1))
    outbox = TableStore(spark, scratch).read("outbox")
    assert {r.voc_master_id for r in outbox.where("batch_id = 2").collect()} == failed


def test_an_empty_batch_replaces_the_earlier_one(spark, scratch):
    store = TableStore(spark, scratch)
    picked = spark.createDataFrame([("a", "C1"), ("b", "C2")], "id string, voc_no string")
    assert dispatch.outbox_append(picked, store, 1).count() == 2
    assert dispatch.outbox_append(picked.where("false"), store, 1).count() == 0
    assert dispatch.next_batch(store) == 1


def test_items_of_dispatcher_and_rescue_reach_the_worker_once(spark, tables, scratch):
    picked = dispatch.dispatch(tables, TableStore(spark, scratch), NOW, limit=5)
    rescued = dispatch.rescue_stuck(tables, TableStore(spark, scratch), NOW)
    store = TableStore(spark, scratch)
    results = worker.worker_run(tables, store, NOW, items=dispatch.queued_items(store))
    queued = [r.id for r in picked.collect()] + [r.id for r in rescued.collect()]
    assert len(queued) > 5 and sorted(r.case_id for r in results.collect()) == sorted(queued)
    assert results.where("triage <> 'ready'").isEmpty()


def test_refreshed_summary_equals_a_full_rebuild(spark, tables, scratch):
    since = datetime(2026, 6, 1)
    # Start from a summary with made-up codes in the rows that the refresh must replace.
    changed = summary.changed_cases(tables, since).withColumn("old", F.lit(True))
    full = summary.case_summary(tables, keep_id=True)
    assert 0 < changed.count() < tables.cases.count() / 2
    code = next(f.name for f in full.schema.fields if f.name != "id" and f.dataType.simpleString() == "string")
    TableStore(spark, scratch).write("case_summary", full.join(changed, "id", "left").withColumn(
        code, F.when(F.col("old"), "outdated").otherwise(F.col(code))).select(*full.columns))
    for _ in range(2):
        summary.refresh_case_summary(tables, TableStore(spark, scratch), since)
        assert collected(summary.summary_by_case(TableStore(spark, scratch)).read()) == collected(full)


def test_a_keyed_change_rewrites_only_its_buckets(spark, scratch):
    store = TableStore(spark, scratch)
    rows = spark.range(100).select(F.col("id").cast("string").alias("id"), F.lit(0).alias("n"))
    table = KeyedTable(store, "numbers", "id", rows.schema)
    table.write(rows)
    keys = rows.where("id in ('5', '7')").select("id")
    table.replace(keys, keys.where("id = '5'").withColumn("n", F.lit(1)))
    again = KeyedTable(TableStore(spark, scratch), "numbers", "id", rows.schema)
    assert collected(again.read()) == sorted([(str(i), int(i == 5)) for i in range(100) if i != 7], key=str)
    assert 1 <= len(store.numbered("numbers/change-2", "bucket=")) <= 2
    table.replace(keys.where("false"), rows.where("false"))
    table.write(rows.where("false"))
    assert again.read().isEmpty()


def test_every_file_must_have_the_declared_types(spark, tables, scratch):
    path = f"{scratch}/cases.parquet"
    tables.cases.limit(5).write.parquet(path)
    assert table_scan(spark, path, SCHEMAS["cases"]).count() == 5
    tables.cases.limit(5).withColumn("updated_at", F.col("updated_at").cast("date")).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        table_scan(spark, path, SCHEMAS["cases"])


def run_worker(spark, tables, scratch, checkpoint, folder, name="work_items.parquet"):
    source = streams.stream_source(spark, folder, SCHEMAS["work_items"], file_glob=name)
    store = TableStore(spark, f"{scratch}/out")
    streams.run_worker(source, tables, store, f"{scratch}/{checkpoint}", NOW).awaitTermination()
    return collected(streams.worker_results(store))


def test_worker_stream_started_again_gives_the_same_rows(spark, tables, scratch):
    first = run_worker(spark, tables, scratch, "checkpoint", tables.folder)
    # What the checkpoint holds when the process stops before the first commit.
    for part in ("metadata", "offsets", "sources"):
        source = f"{scratch}/checkpoint/{part}"
        (shutil.copytree if os.path.isdir(source) else shutil.copy)(source, f"{scratch}/stopped-{part}")
    os.makedirs(f"{scratch}/again")
    for part in ("metadata", "offsets", "sources"):
        os.rename(f"{scratch}/stopped-{part}", f"{scratch}/again/{part}")
    answers = len(os.listdir(f"{scratch}/out"))
    assert run_worker(spark, tables, scratch, "again", tables.folder) == first
    assert len(os.listdir(f"{scratch}/out")) == answers
    assert any(row[2] == "ready" for row in first)


def test_a_second_stream_on_the_store_loses_nothing(spark, tables, scratch):
    items = tables.work_items.dropDuplicates(["msg_id"])
    for name, half in (("one", "msg_id % 2 = 0"), ("two", "msg_id % 2 = 1")):
        items.where(half).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
        rows = run_worker(spark, tables, scratch, f"checkpoint-{name}", scratch, f"{name}.parquet")
    assert sorted(row[0] for row in rows) == sorted(r.msg_id for r in items.collect())
    ready = [row[1] for row in rows if row[2] == "ready"]
    assert len(ready) == len(set(ready)) > 0
