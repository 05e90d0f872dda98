"""Every job that has a DuckDB statement of its result must return exactly that bag of rows,
on the regular tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd
import pytest

from caseflow import entrypoints as jobs
from caseflow.operators import delivery, jobs as job_api, quality
from caseflow.plans import dispatch, history, monitoring, service, summary
from conftest import data_dir

TABLES = ("cases", "case_details", "taxonomy_map", "status_map", "tracking_notes", "work_items",
          "send_results", "jobs", "job_starts", "events")

ORACLES = {
    "case_summary": summary.CASE_SUMMARY_SQL,
    "case_payload": summary.CASE_PAYLOAD_SQL,
    "backlog_by_status": monitoring.BACKLOG_BY_STATUS_SQL,
    "due_cases": monitoring.DUE_CASES_SQL,
    "due_reason_breakdown": monitoring.DUE_REASON_SQL,
    "prefix_cases": monitoring.PREFIX_CASES_SQL,
    "unmapped_cases": monitoring.UNMAPPED_CASES_SQL,
    "status_map_coverage": monitoring.STATUS_MAP_COVERAGE_SQL,
    "taxonomy_ambiguous_keys": monitoring.TAXONOMY_AMBIGUOUS_KEYS_SQL,
    "taxonomy_lookup": monitoring.TAXONOMY_LOOKUP_SQL,
    "status_code_lookup": monitoring.STATUS_CODE_LOOKUP_SQL,
    "taxonomy_path": monitoring.TAXONOMY_PATH_SQL,
    "detail_fanout": monitoring.DETAIL_FANOUT_SQL,
    "busiest_cases": monitoring.BUSIEST_CASES_SQL,
    "latest_note_per_case": monitoring.LATEST_NOTE_PER_CASE_SQL,
    "latest_event_per_user": monitoring.LATEST_EVENT_PER_USER_SQL,
    "unsent_note_changes": monitoring.UNSENT_NOTE_CHANGES_SQL,
    "summary_fanout": monitoring.SUMMARY_FANOUT_SQL,
    "delivery_outcome": delivery.DELIVERY_OUTCOME_SQL,
    "delivery_attempts_per_case": delivery.DELIVERY_ATTEMPTS_PER_CASE_SQL,
    "daily_delivery_stats": delivery.DAILY_DELIVERY_STATS_SQL,
    "failure_catalog": delivery.FAILURE_CATALOG_SQL,
    "failure_streaks": delivery.FAILURE_STREAKS_SQL,
    "keyed_update_rejects": delivery.KEYED_UPDATE_REJECTS_SQL,
    "orphan_audit": quality.ORPHAN_AUDIT_SQL,
    "unique_key_audit": quality.UNIQUE_KEY_AUDIT_SQL,
    "cascade_delete_details": quality.CASCADE_DELETE_DETAILS_SQL,
    "restrict_delete_report": quality.RESTRICT_DELETE_REPORT_SQL,
    "set_null_main_case": quality.SET_NULL_MAIN_CASE_SQL,
    "uuid_key_check": quality.UUID_KEY_CHECK_SQL,
    "job_list": job_api.JOB_LIST_SQL,
    "job_dispatch_gate": job_api.JOB_DISPATCH_GATE_SQL,
    "dispatch_tick": dispatch.DISPATCH_TICK_SQL,
    "dispatch_backlog": dispatch.DISPATCH_BACKLOG_SQL,
    "claim_cases": dispatch.CLAIM_CASES_SQL,
    "release_claims": dispatch.RELEASE_CLAIMS_SQL,
    "rescue_stuck": dispatch.RESCUE_STUCK_SQL,
    "outbox_append": dispatch.OUTBOX_APPEND_SQL,
    "settle_outcomes": dispatch.SETTLE_OUTCOMES_SQL,
    "sync_cycle": dispatch.SYNC_CYCLE_SQL,
    "sync_state_replay": dispatch.SYNC_STATE_REPLAY_SQL,
    "receiver_error_trend": delivery.RECEIVER_ERROR_TREND_SQL,
    "case_status_history": history.CASE_STATUS_HISTORY_SQL,
    "partner_resync": service.PARTNER_RESYNC_SQL,
    "sync_service_round": service.SYNC_SERVICE_ROUND_SQL,
    "summary_refresh_plan": summary.SUMMARY_REFRESH_PLAN_SQL,
}


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = dt.datetime(v.year, v.month, v.day)
    return v


def bag(frame: pd.DataFrame, columns) -> list:
    rows = [tuple(_value(x) for x in r) for r in frame[list(columns)].itertuples(index=False)]
    return sorted(rows, key=repr)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_duckdb(spark, folder, name):
    got = getattr(jobs, name)(spark, folder).toPandas()
    expected = duck(folder).sql(ORACLES[name]).df()
    assert sorted(got.columns) == sorted(expected.columns)
    assert bag(got, got.columns) == bag(expected, got.columns)


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_flagship_at_larger_scale(spark, name):
    folder = data_dir(name)
    got = jobs.case_summary(spark, folder).toPandas()
    expected = duck(folder).sql(summary.CASE_SUMMARY_SQL).df()
    assert bag(got, got.columns) == bag(expected, got.columns)
