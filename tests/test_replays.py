"""Jobs without a SQL statement of their result, checked against plain-Python replays of
the same rules over the stored tables, and against their stated laws."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from caseflow import entrypoints as jobs
from caseflow.operators import jobs as job_api, quality
from caseflow.plans import dispatch, monitoring, summary
from caseflow.sources.tables import CaseTables
from conftest import data_dir

NOW = datetime(2026, 7, 10)
UUID = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def read(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def none_if_na(v):
    return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v


def decode(payload):
    """(problem, case_id, voc_no) of a queue payload, by plain JSON parsing."""
    try:
        body = json.loads(payload)
    except (TypeError, ValueError):
        return "invalid", None, None
    if not isinstance(body, dict):
        return "invalid", None, None
    value = body.get("vocMasterId")
    number = body.get("vocNo") if isinstance(body.get("vocNo"), str) else None
    if value is None or value == "":
        return "invalid", None, number
    if not isinstance(value, str) or not UUID.fullmatch(value.lower()):
        return "malformed", None, number
    return None, value.lower(), number


def replay_worker(folder: str, now: datetime) -> dict:
    items = read(folder, "work_items").drop_duplicates("msg_id")
    cases = read(folder, "cases")
    state = dict(zip(cases["id"], cases["last_run_status"].map(none_if_na)))
    answers = {}
    results = read(folder, "send_results").dropna(subset=["msg_id"])
    for row in results.sort_values("attempt_id").itertuples():
        answers[int(row.msg_id)] = row
    out = {}
    for row in items.sort_values(["enqueued_at", "msg_id"]).itertuples():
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


def test_worker_run_equals_replay(spark, folder):
    got = {r.msg_id: (r.case_id, r.triage, r.outcome,
                      pd.Timestamp(r.settled_at) if r.settled_at else None)
           for r in jobs.worker_run(spark, folder).collect()}
    assert got == replay_worker(folder, NOW)


JS_SPACE = (" \t\n\v\f\r\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
            "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000\ufeff")


def js_number_key(text):
    """What ``Number(text)`` gives, as a bigint key when whole and in range, else None."""
    if text is None:
        return None
    t = text.strip(JS_SPACE)
    if t == "":
        value = 0.0
    elif re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t):
        value = float(t)
    elif re.fullmatch(r"0[xX][0-9a-fA-F]+", t):
        value = float(int(t[2:], 16))
    else:
        return None
    if not math.isfinite(value) or value != math.floor(value):
        return None
    if not -2.0 ** 63 <= value < 2.0 ** 63:
        return None
    return int(value)


ODD_IDS = ["12", " 28 ", "12.0", "1e3", "0x1F", "0XfF", "-12", "+7", "abc", "", "   ", None,
           "1.5", ".5e1", "5.", "1e400", "0x", "0x10000000000000000", "9223372036854775807", "0x20000000000001", "0x" + "0" * 300 + "1f",
           "12abc", "\t9\n", "Infinity", "1_000", "0b11", "--1", "1e-2"]


def test_job_id_cast_matches_number_rules(spark, scratch):
    from conftest import write_tables
    # Start requests made up for the test, one per odd id text.
    rows = [dict(request_id=i, job_id=t, requested_at=NOW, via="service") for i, t in enumerate(ODD_IDS)]
    write_tables(spark, scratch, {"job_starts": rows})
    got = {r.request_id: (r.job_id, r.valid)
           for r in job_api.job_id_cast(CaseTables(spark, scratch).job_starts).collect()}
    for i, text in enumerate(ODD_IDS):
        key = js_number_key(text)
        assert got[i] == (key, key is not None), text


def test_job_id_cast_on_tables(spark, folder):
    got = {r.request_id: r.job_id for r in jobs.job_id_cast(spark, folder).collect()}
    starts = read(folder, "job_starts")
    assert got == {int(r.request_id): js_number_key(none_if_na(r.job_id))
                   for r in starts.itertuples()}


def replay_job_start(folder, from_status, to_status):
    jobs_table = read(folder, "jobs")
    status = {int(r.id): none_if_na(r.status) for r in jobs_table.itertuples()}
    names = {int(r.id): none_if_na(r.name) for r in jobs_table.itertuples()}
    starts = read(folder, "job_starts")
    starts = starts[starts["via"] == "service"].sort_values(["requested_at", "request_id"])
    out = {}
    for r in starts.itertuples():
        key = js_number_key(none_if_na(r.job_id))
        message = None
        if key is None:
            result = "invalid id"
        elif key not in status:
            result = "Job not found"
        elif status[key] != from_status:
            result = "Job already started or completed"
        else:
            result = "Job started"
            message = json.dumps({"jobId": key, "name": names[key]}, separators=(",", ":"),
                                 ensure_ascii=False)
            status[key] = to_status
        out[int(r.request_id)] = (key, result, message)
    return out


@pytest.mark.parametrize("labels", [("IN_PROGRESS", "IN_PROGRESS"), ("PENDING", "RUNNING")])
def test_job_start_equals_replay(spark, folder, labels):
    t = CaseTables(spark, folder)
    got = {r.request_id: (r.job_id, r.result, r.message)
           for r in job_api.job_start(t.job_starts, t.jobs, *labels).collect()}
    assert got == replay_job_start(folder, *labels)


def test_job_service_examples(spark, scratch):
    from conftest import write_tables
    # The job API's own examples: a pending job 1, a running job 2, and an unknown id 999.
    write_tables(spark, scratch, {
        "jobs": [dict(id=1, name="test-job", status="PENDING", created_at=NOW, updated_at=NOW),
                 dict(id=2, name="job-2", status="RUNNING", created_at=NOW, updated_at=NOW)],
        "job_starts": [dict(request_id=1, job_id="999", requested_at=NOW, via="service"),
                       dict(request_id=2, job_id="2", requested_at=NOW, via="service"),
                       dict(request_id=3, job_id="1", requested_at=NOW, via="service")]})
    t = CaseTables(spark, scratch)
    got = {r.request_id: (r.result, r.message)
           for r in job_api.job_start(t.job_starts, t.jobs, "PENDING", "RUNNING").collect()}
    assert got == {1: ("Job not found", None), 2: ("Job already started or completed", None),
                   3: ("Job started", '{"jobId":1,"name":"test-job"}')}
    started = job_api.job_start(t.job_starts, t.jobs, "PENDING", "RUNNING")
    after = {r.id: r.status for r in job_api.job_status_after_start(t.jobs, started, "RUNNING").collect()}
    assert after == {1: "RUNNING", 2: "RUNNING"}
    created = job_api.job_create(t.jobs, spark.createDataFrame([(1, "new-job"), (2, None)],
                                                               "seq long, name string"), NOW)
    assert sorted((r.id, r.name, r.status) for r in created.collect()) == [
        (3, "new-job", "IN_PROGRESS"), (4, None, "IN_PROGRESS")]


def test_job_create_ids_follow_the_largest(spark, folder):
    got = jobs.job_create(spark, folder).toPandas()
    existing = read(folder, "jobs")
    assert sorted(got["id"]) == list(range(existing["id"].max() + 1,
                                           existing["id"].max() + 1 + len(existing)))
    by_id = got.set_index("id")["name"].map(none_if_na).to_dict()
    expected = existing.sort_values("id")["name"].map(none_if_na).tolist()
    assert [by_id[k] for k in sorted(by_id)] == expected


def test_route_start(spark, folder):
    got = {r.request_id: (r.result, r.message) for r in jobs.job_route_start(spark, folder).collect()}
    known = set(read(folder, "jobs")["id"].astype(int))
    starts = read(folder, "job_starts")
    for r in starts[starts["via"] == "route"].itertuples():
        key = js_number_key(none_if_na(r.job_id))
        if key is None:
            assert got[r.request_id] == ("invalid id", None)
        elif key not in known:
            assert got[r.request_id] == ("not found", None)
        else:
            assert got[r.request_id] == ("queued", json.dumps({"id": key}, separators=(",", ":")))


def replay_drain(folder, start, limit=5, rounds=50):
    cases = read(folder, "cases")
    cases = cases[cases["voc_no"].str.startswith("C")].sort_values(["updated_at", "id"])
    sr = read(folder, "send_results").dropna(subset=["voc_master_id"])
    sr = sr.sort_values(["started_at", "attempt_id"]).groupby("voc_master_id").tail(1)
    fails = {r.voc_master_id: (pd.isna(r.http_status) or not 200 <= r.http_status <= 299)
             for r in sr.itertuples()}
    state = {r.id: [none_if_na(r.last_run_status), r.last_run_date, r.updated_at]
             for r in cases.itertuples()}
    order = list(cases["id"])
    out = []
    for rnd in range(1, rounds + 1):
        when = pd.Timestamp(start + timedelta(minutes=rnd))

        def due(i):
            s, d, u = state[i]
            return pd.isna(d) or d < u or s in ("ERROR", "IN_PROGRESS")
        picked = [i for i in order if due(i)][:limit]
        if not picked:
            break
        for i in picked:
            state[i][0] = "ERROR" if fails.get(i, False) else "COMPLETE"
            state[i][1] = when
            out.append((rnd, i, state[i][0]))
    return sorted(out)


def test_drain_backlog_equals_replay(spark, folder):
    got = sorted((r["round"], r.id, r.outcome) for r in jobs.drain_backlog(spark, folder).collect())
    assert got == replay_drain(folder, NOW)


def test_every_rendered_envelope_is_delivered(spark, folder):
    delivered = sorted(r.id for r in jobs.soap_delivery(spark, folder).collect())
    assert delivered == sorted(r.id for r in jobs.soap_envelope(spark, folder).collect())


def test_approx_queued_cases_within_tolerance(spark, folder):
    got = jobs.approx_queued_cases(spark, folder).toPandas()
    exact = duckdb.sql(f"""
        WITH p AS (SELECT msg_id, enqueued_at, CASE WHEN json_valid(payload) THEN payload END AS j
                   FROM '{folder}/work_items.parquet'),
        n AS (SELECT msg_id, CAST(enqueued_at AS DATE) AS d,
                     lower(json_extract_string(j, '$.vocMasterId')) AS c FROM p
              WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.vocMasterId') = 'VARCHAR')
        SELECT d, count(DISTINCT msg_id) AS m, count(DISTINCT c) AS k FROM n
        WHERE regexp_full_match(c, '[0-9a-f]{{8}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{12}}')
        GROUP BY d""").df()
    exact = {pd.Timestamp(r.d).date(): (r.m, r.k) for r in exact.itertuples()}
    assert len(got) == len(exact)
    for r in got.itertuples():
        messages, cases = exact[r.queue_date]
        assert r.messages == messages
        assert abs(r.approx_cases - cases) <= 0.05 * cases


def test_latency_quantiles_are_observed_values_near_their_rank(spark, folder):
    got = jobs.delivery_latency_quantiles(spark, folder).toPandas()
    items = read(folder, "work_items").drop_duplicates("msg_id")
    sr = read(folder, "send_results").dropna(subset=["msg_id"])
    first = sr.sort_values("attempt_id").groupby("msg_id").head(1)
    joined = items.merge(first, on="msg_id").dropna(subset=["finished_at"])
    joined["latency"] = (joined["finished_at"] - joined["enqueued_at"]).dt.total_seconds()
    joined["day"] = joined["enqueued_at"].dt.date
    assert len(got) == joined["day"].nunique()
    for r in got.itertuples():
        values = sorted(joined.loc[joined["day"] == r.queue_date, "latency"])
        assert r.messages == len(values)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-6]
            assert ranks, (r.queue_date, q, v)
            target = q * len(values)
            assert min(abs(k - target) for k in ranks) <= max(1.0, 0.01 * len(values)) + 1


def test_row_rule_flags_match_python(spark, folder):
    got = {r.id: list(r.failed) for r in jobs.row_rule_flags(spark, folder).collect()}
    cases = read(folder, "cases")
    rules = [r for r in quality.CASE_RULES if r.table == "cases"]
    order = list(cases.columns)
    rules.sort(key=lambda r: (order.index(r.column), quality.RULE_ORDER.index(r.rule)))
    uuid_any = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
    for row in cases.to_dict("records"):
        expected = []
        for rule in rules:
            v = none_if_na(row[rule.column])
            if rule.rule == "required":
                broken = v is None
            elif rule.rule == "max_length":
                broken = v is not None and len(v) > rule.limit
            elif rule.rule == "uuid":
                broken = v is not None and not uuid_any.fullmatch(v)
            else:
                broken = v is not None and v not in rule.allowed
            if broken:
                expected.append(f"{rule.column}:{rule.rule}")
        assert got[row["id"]] == expected


def test_column_rule_audit_counts_match_row_flags(spark, folder):
    audit = {(r.table_name, r.column_name, r.rule): r.failures
             for r in jobs.column_rule_audit(spark, folder).collect()}
    assert len(audit) == len(quality.CASE_RULES)
    flags = [f for r in jobs.row_rule_flags(spark, folder).collect() for f in r.failed]
    for (table, column, rule), failures in audit.items():
        if table == "cases":
            assert failures == flags.count(f"{column}:{rule}")


def test_changed_summary_is_the_full_summary_of_changed_cases(spark, folder):
    t = CaseTables(spark, folder)
    since = datetime(2026, 6, 1)
    changed = summary.changed_cases(t, since)
    full = summary.case_summary(t, keep_id=True).join(changed, on="id", how="left_semi")
    cols = list(summary.SUMMARY_COLUMNS)
    got = jobs.changed_case_summary(spark, folder)
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, full.select(*cols).collect()), key=repr)


def test_blocked_head_of_line(spark, folder):
    got = jobs.blocked_head_of_line(spark, folder).collect()
    assert len(got) == 1
    cases = read(folder, "cases")
    due = cases[cases["voc_no"].str.startswith("C") & (
        cases["last_run_date"].isna() | (cases["last_run_date"] < cases["updated_at"])
        | cases["last_run_status"].isin(["ERROR", "IN_PROGRESS"]))].sort_values(["updated_at", "id"])
    head, rest = due.head(5), due.iloc[5:]
    row = got[0]
    assert list(row.batch) == list(head["id"])
    assert row.retries == int(head["last_run_status"].isin(["ERROR", "IN_PROGRESS"]).sum())
    assert row.waiting == len(rest)
    assert (row.oldest_waiting is None) == rest.empty
    if not rest.empty:
        assert pd.Timestamp(row.oldest_waiting) == rest["updated_at"].min()


def test_queued_payloads_are_payload_rows_of_queued_cases(spark, folder):
    t = CaseTables(spark, folder)
    got = summary.queued_case_payloads(t)
    ids = summary.queued_case_ids(t.work_items)
    expected = summary.case_payload(t).join(ids, on="id", how="left_semi").withColumnRenamed(
        "id", "case_id")
    assert sorted(map(tuple, got.collect()), key=repr) == \
        sorted(map(tuple, expected.select(*got.columns).collect()), key=repr)


def test_encoded_messages_decode_back(spark, folder):
    encoded = jobs.work_item_encode(spark, folder).toPandas()
    cases = read(folder, "cases").set_index("id")
    for r in encoded.itertuples():
        body = json.loads(r.payload)
        assert list(body) == ["vocMasterId", "vocNo"]
        assert body["vocMasterId"] == r.id and body["vocNo"] == cases.loc[r.id, "voc_no"]
        assert ", " not in r.payload.replace(body["vocNo"], "")


def test_backlog_law(spark, folder):
    backlog = jobs.backlog_by_status(spark, folder).collect()
    due = monitoring.due_prefix_cases(CaseTables(spark, folder)).count()
    assert sum(r.due for r in backlog) == due


def test_dispatch_tick_is_head_of_backlog(spark, folder):
    tick = [r.id for r in jobs.dispatch_tick(spark, folder).orderBy("queue_order").collect()]
    backlog = [r.id for r in jobs.dispatch_backlog(spark, folder).orderBy("queue_order").collect()]
    assert tick == backlog[:5]


def test_sync_cycle_second_pass_selects_failures_only(spark, folder, scratch):
    from caseflow.sources.store import TableStore
    t = CaseTables(spark, folder)
    first = dispatch.sync_cycle(t, TableStore(spark, scratch + "/one"), NOW)
    after = first.join(t.cases.drop("last_run_status", "last_run_date"), on="id")
    again = dispatch.due_selection(after).select("id", "last_run_status").collect()
    assert all(r.last_run_status == "ERROR" for r in again)


def test_backlog_age(spark, folder):
    got = {r.reason: r for r in jobs.backlog_age(spark, folder).collect()}
    reasons = {r.id: r.reason for r in jobs.due_reason_breakdown(spark, folder).collect()}
    cases = read(folder, "cases").set_index("id")
    for reason in set(reasons.values()):
        ids = [i for i, r in reasons.items() if r == reason]
        ages = sorted(((pd.Timestamp(NOW) - cases.loc[i, "updated_at"]).total_seconds() / 3600.0)
                      for i in ids)
        row = got[reason]
        assert row.cases == len(ids)
        assert pd.Timestamp(row.oldest_updated_at) == min(cases.loc[i, "updated_at"] for i in ids)
        for q, v in ((0.5, row.p50_age_hours), (0.95, row.p95_age_hours)):
            ranks = [k + 1 for k, x in enumerate(ages) if abs(x - v) < 1e-6]
            assert ranks and min(abs(k - q * len(ages)) for k in ranks) <= 1 + 0.01 * len(ages)


def test_drain_law_failing_head_repeats(spark, folder):
    rounds = {}
    for r in jobs.drain_backlog(spark, folder).collect():
        rounds.setdefault(r["round"], []).append((r.id, r.outcome))
    for number, sends in rounds.items():
        if len(sends) == 5 and all(outcome == "ERROR" for _, outcome in sends) \
                and number + 1 in rounds:
            assert sorted(i for i, _ in rounds[number + 1]) == sorted(i for i, _ in sends)
    assert all(len(s) <= 5 for s in rounds.values())
    assert sorted(rounds) == list(range(1, len(rounds) + 1))


def test_successful_cycle_leaves_nothing_due_and_an_edit_makes_one_due(spark, folder, scratch):
    from caseflow.sources import transport as tx
    from caseflow.sources.store import TableStore
    t = CaseTables(spark, folder)
    state = dispatch.sync_cycle(t, TableStore(spark, scratch), NOW,
                                receiver=tx.RecordedReceiver(default_status=200))
    after = t.cases.drop("last_run_status", "last_run_date").join(state, on="id")
    assert dispatch.due_selection(after).count() == 0
    edited_id = after.where(F.col("voc_no").startswith("C")).orderBy("id").first().id
    edited = after.withColumn("updated_at", F.when(
        F.col("id") == edited_id, F.lit(NOW + timedelta(hours=1))).otherwise(F.col("updated_at")))
    assert [r.id for r in dispatch.due_selection(edited).collect()] == [edited_id]
