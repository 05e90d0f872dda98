"""The service jobs: paced delivery, the service round, monthly replays and histories."""

from __future__ import annotations

import hashlib
import time
from collections import Counter
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from caseflow import entrypoints as jobs
from caseflow.plans import dispatch, history, service, summary
from caseflow.sources import transport as tx
from caseflow.sources.store import TableStore
from caseflow.sources.tables import CaseTables
from conftest import data_dir, write_tables

NOW = datetime(2026, 7, 10)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, request):
    return CaseTables(spark, data_dir(request.param))


def latest_answers(tables, until=None):
    """The attempt with the latest start of each case."""
    attempts = tables.send_results.toPandas()
    attempts = attempts[attempts.voc_master_id.notna()]
    attempts = attempts if until is None else attempts[attempts.started_at <= until]
    return attempts.sort_values(["started_at", "attempt_id"]).groupby("voc_master_id").last(skipna=False)


def outcome(answers, case_id):
    status = answers.http_status.get(case_id, 200)
    return "COMPLETE" if not pd.isna(status) and 200 <= status <= 299 else "ERROR"


def test_endpoint_delivery_logs_what_was_sent(spark, tables, scratch):
    log = {r.id: r for r in jobs.endpoint_delivery(spark, tables.folder).collect()}
    envelopes = {r.id: r.envelope.encode() for r in summary.soap_envelopes(tables).collect()}
    claimed = {r.id for r in tables.cases.where("last_run_status = 'IN_PROGRESS'").collect()}
    assert set(log) == claimed != set()
    answers = latest_answers(tables)
    for case_id, row in log.items():
        assert (row.envelope_bytes, row.envelope_sha256) == (
            len(envelopes[case_id]), hashlib.sha256(envelopes[case_id]).hexdigest())
        assert row.outcome == outcome(answers, case_id)


def test_delivery_settles_and_a_second_run_sends_nothing(spark, tables, scratch):
    store, receiver = TableStore(spark, scratch), tx.RecordedReceiver(default_status=200)
    log = service.deliver_claimed(tables, store, receiver, NOW, least_seconds=0)
    state = {r.id: r.last_run_status for r in TableStore(spark, scratch).read("sync_state").collect()}
    assert all(state[r.id] == r.outcome for r in log.collect())
    assert service.deliver_claimed(tables, TableStore(spark, scratch), receiver, NOW, least_seconds=0).isEmpty()


def test_nothing_is_sent_without_a_receiver(spark, tables, scratch):
    with pytest.raises(ValueError):
        service.deliver_claimed(tables, TableStore(spark, scratch), None, NOW)
    with pytest.raises(ValueError):
        jobs.send_claimed(spark, tables.folder, scratch, address="")


@pytest.mark.parametrize("partitions", [1, 4])
def test_all_tasks_share_one_pace(spark, partitions):
    class TimedReceiver:
        """Answers every send with a failure and the time when it came."""

        def answer(self, rows):
            return pd.DataFrame({"http_status": pd.array([500], dtype="Int32"), "error": [None],
                                 "finished_at": [datetime.fromtimestamp(time.time())]})

    rows = spark.createDataFrame([(i, "x", str(i)) for i in range(12)], "id long, envelope string, idempotency_key string")
    spark.range(4).repartition(4).mapInPandas(lambda b: b, "id long").collect()  # workers are running
    sent = sorted(r.finished_at.timestamp() for r in tx.deliver(
        rows, TimedReceiver(), ["id"], partitions=partitions, min_interval_s=0.2).collect())
    assert len(sent) == 12
    assert sent[-1] - sent[0] >= (12 - partitions) * 0.2 - 0.1
    # However the tasks started, no second has more sends than the pace allows, and one for each task.
    assert max(sum(t <= other < t + 1 for other in sent) for t in sent) <= 5 + partitions


def test_a_second_worker_run_takes_nothing(spark, tables, scratch):
    first = service.service_round(tables, TableStore(spark, scratch), NOW)
    ready = Counter(r.case_id for r in first.where("triage = 'ready'").collect())
    assert ready and set(ready.values()) == {1}
    assert service.consume_outbox(tables, TableStore(spark, scratch), NOW).isEmpty()
    # Failed cases are due again; only their new items reach the worker.
    failed = {r.case_id for r in first.where("outcome = 'ERROR'").join(
        tables.cases.where("voc_no like 'C%'").select(F.col("id").alias("case_id")), "case_id").collect()}
    dispatch.dispatch(tables, TableStore(spark, scratch), NOW, limit=None)
    assert {r.case_id for r in service.consume_outbox(tables, TableStore(spark, scratch), NOW).collect()} == failed


def test_a_worker_stopped_after_sending_does_not_send_again(spark, tables, scratch):
    store = TableStore(spark, scratch)
    dispatch.dispatch(tables, store, NOW, limit=5)
    first = sorted(map(tuple, service.consume_outbox(tables, store, NOW).collect()))
    sent = store.current_path("answers_outbox_1")
    # The position of a worker that stopped before it was stored.
    store.write("outbox_position", spark.createDataFrame([(0,)], service.POSITION_SCHEMA))
    assert sorted(map(tuple, service.consume_outbox(tables, store, NOW).collect())) == first
    assert store.current_path("answers_outbox_1") == sent


def replayed(tables, passes):
    """The monthly passes one case after the other."""
    cases = tables.cases.where("voc_no like 'C%'").select("id", "created_at", "updated_at").collect()
    state, rows = {}, []
    for at in passes:
        answers = latest_answers(tables, at)
        for case in cases:
            if case.created_at > at:
                continue
            sent_at, last = state.get(case.id, (None, None))
            edited = case.updated_at if case.updated_at <= at else case.created_at
            reason = ("never_sent" if sent_at is None else "retry_error" if last == "ERROR"
                      else "edited" if sent_at < edited else None)
            if reason:
                state[case.id] = at, outcome(answers, case.id)
                rows.append((at, case.id, reason, state[case.id][1]))
    return rows


def test_replay_passes_shuffle_nothing_that_is_kept_by_case(spark, scratch):
    # Without broadcasts, as with tables too large for them.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        store = TableStore(spark, scratch)
        rows = spark.range(100).selectExpr("cast(id as string) as id", "id as n")
        left = store.write_buckets("left", rows, "id", buckets=4)
        right = store.write_buckets("right", rows.withColumnRenamed("n", "m"), "id", buckets=4)
        joined = left.join(right, "id", "left")
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.where("n = m").count() == 100
        assert store.read("left").count() == 100
        assert not [t for t in spark.catalog.listTables() if t.name.startswith("buckets_")]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_monthly_replay_equals_a_plain_one(spark, tables, scratch):
    passes = service.month_starts(datetime(2025, 11, 1), datetime(2026, 7, 1))
    assert len(passes) == 9 and passes[2] == datetime(2026, 1, 1)
    got = service.monthly_replay(tables, TableStore(spark, scratch), passes)
    assert sorted(map(tuple, got.collect())) == sorted(replayed(tables, passes))


def test_resent_cases_are_due_and_queued(spark, tables, scratch):
    store = TableStore(spark, scratch)
    copies = service.partner_resync(tables, store, NOW)
    outdated = copies.where("partner_copy <> 'current'").select("id")
    due = dispatch.due_selection(dispatch.current_cases(tables, store)).select("id")
    assert not outdated.isEmpty() and outdated.join(due, "id", "left_anti").isEmpty()
    assert {r.voc_master_id for r in store.read("outbox").collect()} == {r.id for r in copies.where("resend").collect()} != set()


def test_refresh_plan_adds_up_to_the_refresh(spark, tables):
    plan = jobs.summary_refresh_plan(spark, tables.folder)
    assert plan.agg(F.sum("new_rows")).first()[0] == jobs.changed_case_summary(spark, tables.folder).count()


def test_status_spells_go_on_across_months(spark, scratch):
    def note(i, month, status, case="a"):
        return {"id": f"n{i:02}", "voc_master_id": case, "status": status, "created_at": datetime(2026, month, 5, i)}
    rows = [note(0, 1, "NEW"), note(1, 1, "OPEN"), note(2, 2, "OPEN"), note(2, 2, "OPEN"), note(3, 4, "OPEN"),
            note(4, 4, "NEW"), note(5, 5, "DONE"), note(6, 5, "NEW", "b")]
    folder = write_tables(spark, scratch, {"tracking_notes": rows})
    got = sorted(map(tuple, history.status_spells(CaseTables(spark, folder).tracking_notes).collect()))
    at = lambda month, hour: datetime(2026, month, 5, hour)
    assert got == [("a", 1, "NEW", at(1, 0), at(1, 1), 1), ("a", 2, "OPEN", at(1, 1), at(4, 4), 3),
                   ("a", 3, "NEW", at(4, 4), at(5, 5), 1), ("a", 4, "DONE", at(5, 5), None, 1), ("b", 1, "NEW", at(5, 6), None, 1)]


def test_attempts_carry_the_note_of_their_time(spark, tables):
    got = {r.attempt_id: r for r in jobs.attempt_payload_replay(spark, tables.folder).collect()}
    attempts = tables.send_results.toPandas().drop_duplicates("attempt_id")
    assert set(got) == set(attempts.attempt_id)
    notes = {k: sorted((r.created_at, r.id, r.detail) for r in g.itertuples())
             for k, g in tables.tracking_notes.toPandas().groupby("voc_master_id")}
    envelopes = {r.id: r.envelope for r in summary.soap_envelopes(tables, escape=False).collect()}
    newest = {k: v[-1][2] for k, v in notes.items()}
    for row in attempts.itertuples():
        found = got[row.attempt_id]
        if row.voc_master_id not in envelopes:
            assert (found.note_id, found.envelope_bytes, found.envelope_sha256) == (None, None, None)
            continue
        earlier = [n for n in notes.get(row.voc_master_id, []) if n[0] <= row.started_at]
        detail = earlier[-1][2] if earlier else ""
        old, head = newest.get(row.voc_master_id) or "", "<TrackingDetail>"
        text = envelopes[row.voc_master_id]
        place = text.rindex(head + old) + len(head)
        sent = (text[:place] + detail + text[place + len(old):]).encode()
        assert found.note_id == (earlier[-1][1] if earlier else None)
        assert (found.envelope_bytes, found.envelope_sha256) == (len(sent), hashlib.sha256(sent).hexdigest())
