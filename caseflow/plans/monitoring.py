"""Change detection, backlog monitoring and lookup coverage reports over the case table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.predicates import (
    ERROR, IN_PROGRESS, RETRY_STATUSES, ntz, prefix_match, sync_due)
from caseflow.functions.render import taxonomy_path
from caseflow.operators.case_joins import (
    CASE_TAXONOMY_KEYS, MAP_TAXONOMY_KEYS, latest_notes, status_join, taxonomy_join)
from caseflow.operators.delivery import seconds_between
from caseflow.operators.relational import latest_per_key
from caseflow.plans.summary import queued_case_ids
from caseflow.sources.tables import CaseTables


def prefix_cases(tables: CaseTables, prefix: str = "C") -> DataFrame:
    """Cases whose number is LIKE ``prefix%`` (case-sensitive, wildcards honoured)."""
    return tables.cases.where(prefix_match("voc_no", prefix)).select("id", "voc_no")


def due_cases(tables: CaseTables) -> DataFrame:
    """Every case that is unsent, edited since its last send, failed or in flight."""
    return (tables.cases.where(sync_due())
            .select("id", "voc_no", "updated_at", "last_run_status", "last_run_date"))


def due_prefix_cases(tables: CaseTables, prefix: str = "C") -> DataFrame:
    return tables.cases.where(prefix_match("voc_no", prefix) & sync_due())


def backlog_by_status(tables: CaseTables, prefix: str = "C") -> DataFrame:
    """Prefix cases per stored sync status (null its own group) and how many are due."""
    cases = tables.cases.where(prefix_match("voc_no", prefix))
    return cases.groupBy("last_run_status").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(sync_due()).alias("due"))


def due_reason() -> Column:
    """Why change detection picks a case, first matching reason."""
    return (F.when(F.col("last_run_date").isNull(), F.lit("never_sent"))
            .when(F.col("last_run_status") == IN_PROGRESS, F.lit("in_flight"))
            .when(F.col("last_run_status") == ERROR, F.lit("retry_error"))
            .when(F.col("last_run_date") < F.col("updated_at"), F.lit("edited")))


def due_reason_breakdown(tables: CaseTables, prefix: str = "C") -> DataFrame:
    """Why each due prefix case was picked."""
    return due_prefix_cases(tables, prefix).select("id", due_reason().alias("reason"))


def blocked_head_of_line(tables: CaseTables, prefix: str = "C", limit: int = 5) -> DataFrame:
    """How much of the next ``limit``-case batch is retries, and what waits behind it.

    Only the first ``limit + 1`` due cases are ranked (a top-k that each task computes
    locally); the total is a plain count. One row.
    """
    due = due_prefix_cases(tables, prefix).select("id", "updated_at", "last_run_status")
    head = due.orderBy("updated_at", "id").limit(limit + 1)
    ordered = F.sort_array(F.collect_list(F.struct("updated_at", "id", "last_run_status")))
    head_row = head.agg(ordered.alias("head"))
    batch = F.slice(F.col("head"), 1, limit)
    summary = head_row.select(
        F.transform(batch, lambda s: s["id"]).alias("batch"),
        F.size(F.filter(batch, lambda s: s["last_run_status"].isin(*RETRY_STATUSES)))
        .cast("int").alias("retries"),
        F.try_element_at(F.col("head"), F.lit(limit + 1))["updated_at"].alias("oldest_waiting"),
        F.lit(1).alias("_k"))
    total = due.agg(F.count(F.lit(1)).alias("_due")).withColumn("_k", F.lit(1))
    return summary.join(total, on="_k").select(
        "batch", "retries",
        (F.col("_due") - F.size("batch")).cast("bigint").alias("waiting"),
        "oldest_waiting")


def backlog_age(tables: CaseTables, now, prefix: str = "C", accuracy: int = 10_000) -> DataFrame:
    """How long the due prefix cases have waited since their last edit, per due reason.

    One row per reason: cases, oldest_updated_at, and the approximate median and 95th
    percentile of the age in hours at ``now`` (observed values within 1/accuracy of the
    exact rank).
    """
    due = due_prefix_cases(tables, prefix).select("updated_at", due_reason().alias("reason"))
    age = seconds_between(F.col("updated_at"), ntz(now)) / 3600.0
    quantiles = F.percentile_approx(age, [0.5, 0.95], accuracy)
    return (due.groupBy("reason")
            .agg(F.count(F.lit(1)).alias("cases"), F.min("updated_at").alias("oldest_updated_at"),
                 quantiles.alias("_q"))
            .select("reason", "cases", "oldest_updated_at",
                    F.col("_q")[0].alias("p50_age_hours"), F.col("_q")[1].alias("p95_age_hours")))


def unsent_note_changes(tables: CaseTables, prefix: str = "C") -> DataFrame:
    """Not-due prefix cases whose newest note is newer than their last send."""
    cases = tables.cases.where(prefix_match("voc_no", prefix) & ~sync_due()).select(
        "id", "voc_no", "last_run_date")
    notes = latest_notes(tables.tracking_notes.join(
        cases.select(F.col("id").alias("voc_master_id")), on="voc_master_id", how="left_semi"))
    joined = cases.join(notes, on=cases["id"] == notes["voc_master_id"])
    return (joined.where(F.col("created_at") > F.col("last_run_date"))
            .select("id", "voc_no", "last_run_date", F.col("created_at").alias("note_created_at")))


def claimed_without_message(tables: CaseTables) -> DataFrame:
    """Cases marked in flight that no queued message names."""
    in_flight = tables.cases.where(F.col("last_run_status") == IN_PROGRESS)
    named = queued_case_ids(tables.work_items)
    return in_flight.join(named, on="id", how="left_anti").select("id", "voc_no", "last_run_date")


def unmapped_cases(tables: CaseTables, prefix: str = "C") -> DataFrame:
    """Prefix cases that no taxonomy row matches, with 'null_key' or 'no_mapping'."""
    cases = tables.cases.where(prefix_match("voc_no", prefix))
    keys = (
        tables.taxonomy_map.dropna(subset=list(MAP_TAXONOMY_KEYS))
        .select(*MAP_TAXONOMY_KEYS).distinct()).alias("_m")
    cond = [cases[k] == F.col(f"_m.{m}") for k, m in zip(CASE_TAXONOMY_KEYS, MAP_TAXONOMY_KEYS)]
    unmatched = cases.join(keys, on=cond, how="left_anti")
    any_null = F.lit(False)
    for k in CASE_TAXONOMY_KEYS:
        any_null = any_null | F.col(k).isNull()
    return unmatched.select(
        "id", "voc_no",
        F.when(any_null, F.lit("null_key")).otherwise(F.lit("no_mapping")).alias("reason"))


def status_map_coverage(tables: CaseTables) -> DataFrame:
    """Per distinct case status: cases using it and status map rows translating it."""
    per_status = tables.cases.groupBy("status").agg(F.count(F.lit(1)).alias("cases"))
    map_rows = (
        tables.status_map.groupBy("status_en").agg(F.count(F.lit(1)).alias("map_rows")))
    joined = per_status.join(map_rows, on=per_status["status"] == map_rows["status_en"],
                             how="left")
    return joined.select("status", "cases",
                         F.coalesce(F.col("map_rows"), F.lit(0)).cast("bigint").alias("map_rows"))


def taxonomy_ambiguous_keys(tables: CaseTables) -> DataFrame:
    """Four-key combinations that more than one taxonomy row carries."""
    grouped = (tables.taxonomy_map.dropna(subset=list(MAP_TAXONOMY_KEYS))
               .groupBy(*MAP_TAXONOMY_KEYS)
               .agg(F.count(F.lit(1)).alias("row_count"),
                    F.array_sort(F.collect_list("id")).alias("mapping_ids"),
                    F.array_sort(F.collect_set("cc_code")).alias("cc_codes")))
    return grouped.where(F.col("row_count") >= 2)


def taxonomy_lookup(tables: CaseTables) -> DataFrame:
    """Each case with every taxonomy row matching its four keys (one null row if none)."""
    base = tables.cases.select("id", *CASE_TAXONOMY_KEYS)
    return taxonomy_join(base, tables.taxonomy_map).select("id", "mapping_id", "cc_code", "desc")


def status_code_lookup(tables: CaseTables) -> DataFrame:
    """Each case with every status map row translating its status (one null row if none)."""
    base = tables.cases.select("id", "status")
    return status_join(base, tables.status_map).select("id", "status", "status_map_id",
                                                       "cc_maping")


def taxonomy_paths(tables: CaseTables) -> DataFrame:
    """The description path of every taxonomy row."""
    return tables.taxonomy_map.select("id", taxonomy_path().alias("desc"))


def detail_fanout(tables: CaseTables) -> DataFrame:
    """Detail rows per case (0 when none); counted before the join to the cases."""
    counts = tables.case_details.groupBy("voc_master_id").agg(
        F.count(F.lit(1)).alias("detail_rows"))
    joined = tables.cases.select("id").join(
        counts, on=F.col("id") == F.col("voc_master_id"), how="left")
    return joined.select("id", F.coalesce(F.col("detail_rows"), F.lit(0)).alias("detail_rows"))


def busiest_cases(tables: CaseTables, k: int = 10) -> DataFrame:
    """The ``k`` case ids with the most tracking notes and their share of all notes.

    Counting aggregates map-side first, so a hot case costs no more than any other.
    """
    counts = tables.tracking_notes.groupBy("voc_master_id").agg(
        F.count(F.lit(1)).alias("notes"))
    top = counts.orderBy(F.col("notes").desc(), F.col("voc_master_id").asc()).limit(k)
    total = tables.tracking_notes.agg(F.count(F.lit(1)).alias("_all")).withColumn("_k", F.lit(1))
    place = F.row_number().over(Window.orderBy(F.col("notes").desc(), F.col("voc_master_id")))
    return (top.withColumn("_k", F.lit(1)).join(total, on="_k")
               .select("voc_master_id", "notes",
                       (F.col("notes") / F.col("_all")).alias("share"),
                       place.cast("int").alias("place")))


def latest_note_per_case(tables: CaseTables) -> DataFrame:
    """Newest note of every case id that has notes, orphans included."""
    return latest_notes(tables.tracking_notes)


def latest_event_per_user(tables: CaseTables) -> DataFrame:
    """The newest event of every user (null user ids form one group).

    A null time sorts first in descending order and wins; ties go to the greatest event
    id, then event type, then value.
    """
    events = tables.events.select("user_id", "event_id", "ts", "event_type", "value")
    return latest_per_key(events, ["user_id"], [
        F.col("ts").desc_nulls_first(), F.col("event_id").desc_nulls_last(),
        F.col("event_type").desc_nulls_last(), F.col("value").desc_nulls_last()])


# DuckDB statements of the reports above, used by the tests.
BACKLOG_BY_STATUS_SQL = """
SELECT last_run_status, count(*) AS cases,
       count(*) FILTER (WHERE last_run_date IS NULL OR last_run_date < updated_at
                        OR last_run_status IN ('ERROR', 'IN_PROGRESS')) AS due
FROM cases WHERE voc_no LIKE 'C%' GROUP BY last_run_status
"""

DUE_CASES_SQL = """
SELECT id, voc_no, updated_at, last_run_status, last_run_date FROM cases
WHERE last_run_date IS NULL OR last_run_date < updated_at
   OR last_run_status IN ('ERROR', 'IN_PROGRESS')
"""

DUE_REASON_SQL = """
SELECT id, CASE WHEN last_run_date IS NULL THEN 'never_sent'
                WHEN last_run_status = 'IN_PROGRESS' THEN 'in_flight'
                WHEN last_run_status = 'ERROR' THEN 'retry_error'
                ELSE 'edited' END AS reason
FROM cases WHERE voc_no LIKE 'C%'
  AND (last_run_date IS NULL OR last_run_date < updated_at
       OR last_run_status IN ('ERROR', 'IN_PROGRESS'))
"""

PREFIX_CASES_SQL = "SELECT id, voc_no FROM cases WHERE voc_no LIKE 'C%'"

UNMAPPED_CASES_SQL = """
SELECT c.id, c.voc_no,
       CASE WHEN c.request_type IS NULL OR c.topic IS NULL OR c.issue IS NULL
                 OR c.sub_issue IS NULL THEN 'null_key' ELSE 'no_mapping' END AS reason
FROM cases c WHERE c.voc_no LIKE 'C%' AND NOT EXISTS (
  SELECT 1 FROM taxonomy_map m WHERE c.request_type = m.request_type_id AND c.topic = m.topic_id
     AND c.issue = m.issue_id AND c.sub_issue = m.sub_issue_id)
"""

STATUS_MAP_COVERAGE_SQL = """
SELECT c.status, count(*) AS cases,
       (SELECT count(*) FROM status_map s WHERE s.status_en = c.status) AS map_rows
FROM cases c GROUP BY c.status
"""

TAXONOMY_AMBIGUOUS_KEYS_SQL = """
SELECT request_type_id, topic_id, issue_id, sub_issue_id, count(*) AS row_count,
       list_sort(list(id)) AS mapping_ids,
       list_sort(list(DISTINCT cc_code) FILTER (WHERE cc_code IS NOT NULL)) AS cc_codes
FROM taxonomy_map
WHERE request_type_id IS NOT NULL AND topic_id IS NOT NULL AND issue_id IS NOT NULL
  AND sub_issue_id IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""

TAXONOMY_LOOKUP_SQL = """
SELECT c.id, m.id AS mapping_id, m.cc_code,
       concat_ws(' > ', m.request_type_name, m.topic_name, m.issue_name, m.sub_issue_name) AS "desc"
FROM cases c LEFT JOIN taxonomy_map m ON c.request_type = m.request_type_id
  AND c.topic = m.topic_id AND c.issue = m.issue_id AND c.sub_issue = m.sub_issue_id
"""

STATUS_CODE_LOOKUP_SQL = """
SELECT c.id, c.status, s.id AS status_map_id, s.cc_maping
FROM cases c LEFT JOIN status_map s ON s.status_en = c.status
"""

TAXONOMY_PATH_SQL = """
SELECT id, concat_ws(' > ', request_type_name, topic_name, issue_name, sub_issue_name) AS "desc"
FROM taxonomy_map
"""

DETAIL_FANOUT_SQL = """
SELECT c.id, (SELECT count(*) FROM case_details d WHERE d.voc_master_id = c.id) AS detail_rows
FROM cases c
"""

BUSIEST_CASES_SQL = """
SELECT voc_master_id, notes, notes / (SELECT count(*) FROM tracking_notes) AS share,
       CAST(row_number() OVER (ORDER BY notes DESC, voc_master_id) AS INTEGER) AS place
FROM (SELECT voc_master_id, count(*) AS notes FROM tracking_notes GROUP BY voc_master_id)
ORDER BY notes DESC, voc_master_id LIMIT 10
"""

LATEST_NOTE_PER_CASE_SQL = """
SELECT voc_master_id, note_id, detail, created_at FROM (
  SELECT voc_master_id, id AS note_id, detail, created_at,
         row_number() OVER (PARTITION BY voc_master_id ORDER BY created_at DESC, id DESC) AS rn
  FROM tracking_notes) WHERE rn = 1
"""

LATEST_EVENT_PER_USER_SQL = """
SELECT user_id, event_id, ts, event_type, value FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS FIRST,
         event_id DESC NULLS LAST, event_type DESC NULLS LAST, value DESC NULLS LAST) AS rn
  FROM events) WHERE rn = 1
"""

UNSENT_NOTE_CHANGES_SQL = """
WITH latest AS (
  SELECT voc_master_id, created_at FROM (
    SELECT voc_master_id, created_at,
           row_number() OVER (PARTITION BY voc_master_id ORDER BY created_at DESC, id DESC) AS rn
    FROM tracking_notes) WHERE rn = 1)
SELECT c.id, c.voc_no, c.last_run_date, l.created_at AS note_created_at
FROM cases c JOIN latest l ON l.voc_master_id = c.id
WHERE c.voc_no LIKE 'C%' AND c.last_run_date IS NOT NULL AND c.last_run_date >= c.updated_at
  AND (c.last_run_status IS NULL OR c.last_run_status NOT IN ('ERROR', 'IN_PROGRESS'))
  AND l.created_at > c.last_run_date
"""

SUMMARY_FANOUT_SQL = """
WITH counts AS (
  SELECT c.id,
    (SELECT count(*) FROM case_details d WHERE d.voc_master_id = c.id) AS detail_rows,
    (SELECT count(*) FROM taxonomy_map m WHERE c.request_type = m.request_type_id
       AND c.topic = m.topic_id AND c.issue = m.issue_id AND c.sub_issue = m.sub_issue_id) AS mapping_rows,
    (SELECT count(*) FROM status_map s WHERE s.status_en = c.status) AS status_rows
  FROM cases c WHERE c.voc_no LIKE 'C%')
SELECT id, detail_rows, mapping_rows, status_rows,
       greatest(detail_rows, 1) * greatest(mapping_rows, 1) * greatest(status_rows, 1) AS summary_rows
FROM counts
WHERE greatest(detail_rows, 1) * greatest(mapping_rows, 1) * greatest(status_rows, 1) > 1
"""
