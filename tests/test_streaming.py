"""Streaming jobs: results do not depend on how the input is cut into micro-batches, a
restart from the checkpoint resumes after the last committed batch, and no message is
handled twice."""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from caseflow.plans import dispatch, monitoring
from caseflow.sources.store import TableStore
from caseflow.sources.tables import SCHEMAS, CaseTables
from caseflow.streaming import jobs as streams
from conftest import data_dir
from test_replays import decode, none_if_na, read

NOW = datetime(2026, 7, 10)


def split_table(source: str, target: str, parts: int, shuffle_seed: int | None = None,
                repeat_last: bool = False) -> list[str]:
    """Cut a stored table into ``parts`` files written one after another (oldest first).

    With ``repeat_last`` each file also carries the first row of the file before it, as
    a redelivered copy.
    """
    import numpy as np
    import pyarrow as pa
    table = pq.read_table(source)
    if shuffle_seed is not None:
        table = table.take(np.random.default_rng(shuffle_seed).permutation(table.num_rows))
    os.makedirs(target, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths, previous = [], None
    for i in range(parts):
        chunk = table.slice(i * size, size)
        if repeat_last and previous is not None:
            chunk = pa.concat_tables([previous.slice(0, 1), chunk])
        previous = table.slice(i * size, size)
        path = os.path.join(target, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
        paths.append(path)
    return paths


def replay_worker_batches(folder: str, batch_files: list[str], now: datetime) -> dict:
    """Worker replay that takes the files as batches in order, each message once."""
    import pandas as pd
    cases = read(folder, "cases")
    state = dict(zip(cases["id"], cases["last_run_status"].map(none_if_na)))
    results = read(folder, "send_results").dropna(subset=["msg_id"])
    answers = {int(r.msg_id): r for r in results.sort_values("attempt_id").itertuples()}
    seen, out = set(), {}
    for path in batch_files:
        batch = pd.read_parquet(path)
        batch = batch[~batch["msg_id"].isin(seen)].drop_duplicates("msg_id")
        seen.update(batch["msg_id"])
        for row in batch.sort_values(["enqueued_at", "msg_id"]).itertuples():
            problem, case_id, _ = decode(row.payload)
            outcome = settled = None
            if problem:
                label = problem
            elif case_id not in state:
                label = "ghost"
            elif state[case_id] != "IN_PROGRESS":
                label = "not_claimed"
            else:
                label = "ready"
                answer = answers.get(int(row.msg_id))
                if answer is None:
                    outcome, settled = "ERROR", pd.Timestamp(now)
                elif pd.isna(answer.finished_at):
                    outcome, settled = "RELEASED", None
                else:
                    code = answer.http_status
                    ok = not pd.isna(code) and 200 <= code <= 299
                    outcome, settled = ("COMPLETE" if ok else "ERROR"), answer.finished_at
                state[case_id] = None if outcome == "RELEASED" else outcome
            out[int(row.msg_id)] = (case_id if label not in ("invalid", "malformed") else None,
                                    label, outcome, settled)
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_worker_stream_survives_restart(spark, scratch, name):
    import pandas as pd
    folder = data_dir(name)
    incoming = os.path.join(scratch, "incoming")
    files = split_table(f"{folder}/work_items.parquet", os.path.join(scratch, "all"), 3,
                        shuffle_seed=3, repeat_last=True)
    os.makedirs(incoming)
    store = TableStore(spark, os.path.join(scratch, "out"))
    checkpoint = os.path.join(scratch, "checkpoint")
    tables = CaseTables(spark, folder)

    def run():
        source = streams.stream_source(spark, incoming, SCHEMAS["work_items"], files_per_batch=1)
        streams.run_worker(source, tables, store, checkpoint, NOW).awaitTermination()

    for path in files[:2]:
        os.link(path, os.path.join(incoming, os.path.basename(path)))
    run()
    first = streams.worker_results(store).count()
    os.link(files[2], os.path.join(incoming, os.path.basename(files[2])))
    run()
    got = streams.worker_results(store)
    assert got.count() == got.select("msg_id").distinct().count() > first
    result = {r.msg_id: (r.case_id, r.triage, r.outcome,
                         pd.Timestamp(r.settled_at) if r.settled_at else None)
              for r in got.collect()}
    assert result == replay_worker_batches(folder, files, NOW)


def test_latest_notes_stream_ignores_arrival_order(spark, scratch):
    folder = data_dir("odd")
    incoming = os.path.join(scratch, "notes")
    split_table(f"{folder}/tracking_notes.parquet", incoming, 4, shuffle_seed=11)
    store = TableStore(spark, os.path.join(scratch, "out"))
    source = streams.stream_source(spark, incoming, SCHEMAS["tracking_notes"], files_per_batch=1)
    streams.maintain_latest_notes(source, store, os.path.join(scratch, "cp")).awaitTermination()
    got = streams.latest_note_table(store)
    expected = monitoring.latest_note_per_case(CaseTables(spark, folder))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.select(*got.columns).collect()))


def test_settle_stream_equals_batch_settle(spark, scratch):
    folder = data_dir("odd")
    incoming = os.path.join(scratch, "attempts")
    split_table(f"{folder}/send_results.parquet", incoming, 3, shuffle_seed=5)
    store = TableStore(spark, os.path.join(scratch, "out"))
    tables = CaseTables(spark, folder)
    source = streams.stream_source(spark, incoming, SCHEMAS["send_results"], files_per_batch=1)
    streams.settle_results(source, tables.cases, store, os.path.join(scratch, "cp")).awaitTermination()
    got = streams.settled_state(tables.cases, store)
    expected = dispatch.settle_outcomes(tables, TableStore(spark, os.path.join(scratch, "batch")))
    assert sorted(map(tuple, got.collect()), key=repr) == \
        sorted(map(tuple, expected.select(*got.columns).collect()), key=repr)
    rejects = store.read_or_empty("rejected_attempts", streams.REJECTED_SCHEMA)
    known = {r.id for r in tables.cases.select("id").collect()}
    unknown = [r.attempt_id for r in tables.send_results.collect() if r.voc_master_id not in known]
    assert sorted(r.attempt_id for r in rejects.collect()) == sorted(unknown) != []


def test_ingest_keeps_each_message_once(spark, scratch):
    folder = data_dir("odd")
    incoming = os.path.join(scratch, "queue")
    split_table(f"{folder}/work_items.parquet", incoming, 3, shuffle_seed=2, repeat_last=True)
    store = TableStore(spark, os.path.join(scratch, "out"))
    source = streams.stream_source(spark, incoming, SCHEMAS["work_items"], files_per_batch=1)
    streams.ingest_work_items(source, store, os.path.join(scratch, "cp")).awaitTermination()
    decoded = streams.decoded_work_items(store)
    quarantine = store.read_or_empty("quarantine", streams.QUARANTINE_SCHEMA)
    ids = [r.msg_id for r in decoded.select("msg_id").collect()] + \
          [r.msg_id for r in quarantine.select("msg_id").collect()]
    assert len(ids) == len(set(ids)) == read(folder, "work_items")["msg_id"].nunique()
    problems = {int(r.msg_id): decode(r.payload)[0]
                for r in read(folder, "work_items").itertuples()}
    assert {r.msg_id: r.reason for r in quarantine.collect()} == \
        {k: v for k, v in problems.items() if v}


def test_streams_read_tables_stored_as_folders(spark, scratch):
    from caseflow import entrypoints
    from conftest import data_dir
    source = spark.read.parquet(f"{data_dir('sf0.001')}/work_items.parquet")
    source.repartition(3).write.parquet(f"{scratch}/work_items.parquet")
    whole = entrypoints.work_item_stream_ingest(spark, data_dir("sf0.001"))
    parts = entrypoints.work_item_stream_ingest(spark, scratch)
    ids = lambda df: sorted(r[0] for r in df.select("msg_id").collect())
    assert ids(whole) == ids(parts) != []
