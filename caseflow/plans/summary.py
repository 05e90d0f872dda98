"""Case summary and payload jobs: what the receiver is sent for each case.

The summary is the full join (detail fan-out and ambiguous lookups kept, as a bag); the
payload is one row per case, choosing the lowest taxonomy and status map ids, which is
what the worker actually sends. Both are single DataFrame plans: two broadcast lookups
and one shuffle on the case id, shared by the detail join and the latest-note join.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions.predicates import ntz, prefix_match
from caseflow.functions.render import ENVELOPE_FIELDS, soap_envelope, taxonomy_path, unsafe_xml
from caseflow.operators.case_joins import (
    CASE_TAXONOMY_KEYS, MAP_TAXONOMY_KEYS, detail_join, latest_note_join, status_join,
    taxonomy_join)
from caseflow.operators.relational import latest_per_key
from caseflow.plans.queue import decoded_messages
from caseflow.sources.store import KeyedTable, TableStore
from caseflow.sources.tables import CaseTables

SUMMARY_COLUMNS = ("voc_no", "cc_code", "desc", "status", "cc_maping", "detail", "created_at")
PAYLOAD_COLUMNS = ("id",) + SUMMARY_COLUMNS


def _summary_rows(cases: DataFrame, tables: CaseTables) -> DataFrame:
    base = cases.select("id", "voc_no", "status", *CASE_TAXONOMY_KEYS)
    with_note = latest_note_join(base, tables.tracking_notes)
    with_details = detail_join(with_note, tables.case_details)
    with_mapping = taxonomy_join(with_details, tables.taxonomy_map)
    with_status = status_join(with_mapping, tables.status_map)
    return with_status.select("id", "voc_no", "cc_code", "desc", "status", "cc_maping", "detail",
                              F.col("note_created_at").alias("created_at"))


def case_summary(tables: CaseTables, prefix: str = "C", keep_id: bool = False) -> DataFrame:
    """Every case whose number starts with ``prefix``, joined to its detail rows, taxonomy
    mapping rows and status map rows (one row per combination), with its latest note.

    A bag: repeated rows are kept, soft-deleted cases included, order free.
    """
    rows = _summary_rows(tables.cases.where(prefix_match("voc_no", prefix)), tables)
    return rows if keep_id else rows.drop("id")


def write_case_summary(tables: CaseTables, store: TableStore, prefix: str = "C",
                       name: str = "case_summary") -> DataFrame:
    """Build the summary and store it (with the case id, so it can be refreshed by case)."""
    stored = store.write(name, case_summary(tables, prefix, keep_id=True))
    return stored.select(*SUMMARY_COLUMNS)


def changed_cases(tables: CaseTables, since: datetime, prefix: str = "C") -> DataFrame:
    """Ids of prefix cases touched after ``since``: edited, or given a new note or an
    updated detail row. Each source is reduced to distinct ids before the union."""
    since_lit = ntz(since)
    cases = tables.cases.where(prefix_match("voc_no", prefix))
    edited = cases.where(F.col("updated_at") > since_lit).select("id")
    noted = (tables.tracking_notes.where(F.col("created_at") > since_lit)
             .select(F.col("voc_master_id").alias("id")))
    detailed = (tables.case_details.where(F.col("updated_at") > since_lit)
                .select(F.col("voc_master_id").alias("id")))
    touched = edited.union(noted).union(detailed).distinct()
    return cases.select("id").join(touched, on="id", how="left_semi")


def changed_case_summary(tables: CaseTables, since: datetime, prefix: str = "C") -> DataFrame:
    """Summary rows (with the case id) of the prefix cases changed after ``since``."""
    changed = changed_cases(tables, since, prefix)
    cases = tables.cases.join(changed, on="id", how="left_semi")
    return _summary_rows(cases, tables)


SUMMARY_SCHEMA = T.StructType([
    T.StructField(name, T.TimestampNTZType() if name == "created_at" else T.StringType()) for name in PAYLOAD_COLUMNS])


def summary_by_case(store: TableStore, name: str = "case_summary") -> KeyedTable:
    """The stored summary in the form that refreshes keep up to date."""
    return KeyedTable(store, f"{name}_by_case", "id", SUMMARY_SCHEMA)


def refresh_case_summary(tables: CaseTables, store: TableStore, since: datetime,
                         prefix: str = "C", name: str = "case_summary") -> DataFrame:
    """Incremental refresh: replace the stored summary rows of the cases changed after ``since``.

    Only the buckets with changed cases are rewritten. The first refresh puts the stored summary
    into buckets, or builds it if there is none. The changed rows are returned.
    """
    summary = summary_by_case(store, name)
    if not summary.exists():
        summary.write(store.read(name) if store.exists(name) else case_summary(tables, prefix, keep_id=True))
    delta = store.write(f"{name}_delta", changed_case_summary(tables, since, prefix))
    summary.replace(delta.select("id").distinct(), delta)
    return delta.select(*SUMMARY_COLUMNS)


def first_mapping_per_key(taxonomy_map: DataFrame) -> DataFrame:
    """The lowest-id mapping row of every four-key combination, with its path.

    Every match of a case shares the same four keys, so reducing the (small) map first
    gives each case at most one match without ranking the case rows.
    """
    rows = taxonomy_map.dropna(subset=list(MAP_TAXONOMY_KEYS)).select(
        *MAP_TAXONOMY_KEYS, F.col("id").alias("mapping_id"), "cc_code",
        taxonomy_path().alias("desc"))
    return latest_per_key(rows, list(MAP_TAXONOMY_KEYS), [F.col("mapping_id").asc()])


def first_status_per_label(status_map: DataFrame) -> DataFrame:
    rows = status_map.where(F.col("status_en").isNotNull()).select(
        "status_en", F.col("id").alias("status_map_id"), "cc_maping")
    return latest_per_key(rows, ["status_en"], [F.col("status_map_id").asc()])


def coded_cases(cases: DataFrame, tables: CaseTables) -> DataFrame:
    """Cases with partner code, description and partner status, from the lowest-id mapping and status rows."""
    mapping = (first_mapping_per_key(tables.taxonomy_map)).alias("_m")
    status = (first_status_per_label(tables.status_map))
    base = cases.select("id", "voc_no", "status", *CASE_TAXONOMY_KEYS)
    cond = [base[k] == F.col(f"_m.{m}") for k, m in zip(CASE_TAXONOMY_KEYS, MAP_TAXONOMY_KEYS)]
    with_mapping = base.join(mapping, on=cond, how="left").select(
        base["id"], base["voc_no"], base["status"], F.col("_m.cc_code").alias("cc_code"),
        F.coalesce(F.col("_m.desc"), F.lit("")).alias("desc"))
    with_status = with_mapping.join(status, on=with_mapping["status"] == status["status_en"],
                                    how="left")
    return with_status.select("id", "voc_no", "cc_code", "desc", "status", "cc_maping")


def noted_payloads(coded: DataFrame, tracking_notes: DataFrame) -> DataFrame:
    """Payload rows of ``coded_cases``: each with its latest note."""
    return latest_note_join(coded, tracking_notes).select(
        "id", "voc_no", "cc_code", "desc", "status", "cc_maping", "detail", F.col("note_created_at").alias("created_at"))


def case_payload_rows(cases: DataFrame, tables: CaseTables,
                      tracking_notes: DataFrame | None = None) -> DataFrame:
    """One payload row per case: lowest-id mapping and status rows, latest note.

    Detail rows only repeat a case, so they play no part here.
    """
    notes = tracking_notes if tracking_notes is not None else tables.tracking_notes
    return noted_payloads(coded_cases(cases, tables), notes)


def selected_payloads(ids: DataFrame, tables: CaseTables, tracking_notes: DataFrame | None = None) -> DataFrame:
    """Payload rows of the cases in ``ids`` (a column ``id``). Only their notes are ranked."""
    notes = tables.tracking_notes if tracking_notes is None else tracking_notes
    own = notes.join(ids.select(F.col("id").alias("voc_master_id")), on="voc_master_id", how="left_semi")
    return case_payload_rows(tables.cases.join(ids, on="id", how="left_semi"), tables, own)


def case_payload(tables: CaseTables) -> DataFrame:
    """The payload fields of every case (all prefixes), one row per case."""
    return case_payload_rows(tables.cases, tables)


def queued_case_ids(work_items: DataFrame) -> DataFrame:
    """Distinct case ids named by queued messages (UUIDs, lower-cased)."""
    decoded = decoded_messages(work_items).select(F.col("_d.case_id").alias("id"))
    return decoded.where(F.col("id").isNotNull()).distinct()


def queued_case_payloads(tables: CaseTables) -> DataFrame:
    """Payload rows for exactly the cases that queued messages name, one per case.

    The queued ids filter the cases and, before the latest-note window, the notes.
    """
    return selected_payloads(queued_case_ids(tables.work_items), tables).withColumnRenamed("id", "case_id")


def soap_envelopes(tables: CaseTables, escape: bool = True) -> DataFrame:
    """The SOAP envelope of every case: ``id``, ``envelope``."""
    payload = case_payload(tables)
    return payload.select("id", soap_envelope(escape).alias("envelope"))


def unsafe_xml_payloads(tables: CaseTables) -> DataFrame:
    """Cases whose payload values hold '&', '<' or ']]>', with the affected elements."""
    payload = case_payload(tables)
    flagged = F.array_compact(F.array(*[
        F.when(unsafe_xml(field), F.lit(element)) for element, field in ENVELOPE_FIELDS]))
    return (payload.select("id", "voc_no", flagged.alias("fields"))
                   .where(F.size("fields") > 0))


def match_counts(cases: DataFrame, details: DataFrame, tables: CaseTables) -> DataFrame:
    """``cases`` (id, status and taxonomy keys) with their numbers of mapping and status matches and
    the columns of ``details`` (one row per voc_master_id), all null without a match.

    Counts are aggregated before joining, so no case row is multiplied to find its fan-out.
    """
    mapping_counts = (
        tables.taxonomy_map.dropna(subset=list(MAP_TAXONOMY_KEYS))
        .groupBy(*MAP_TAXONOMY_KEYS).agg(F.count(F.lit(1)).alias("mapping_rows"))).alias("_m")
    status_counts = (
        tables.status_map.where(F.col("status_en").isNotNull())
        .groupBy("status_en").agg(F.count(F.lit(1)).alias("status_rows")))
    cond = [cases[k] == F.col(f"_m.{m}") for k, m in zip(CASE_TAXONOMY_KEYS, MAP_TAXONOMY_KEYS)]
    joined = cases.join(mapping_counts, on=cond, how="left").select(cases["*"], F.col("_m.mapping_rows"))
    joined = joined.join(status_counts, on=joined["status"] == status_counts["status_en"], how="left")
    return joined.join(details, on=joined["id"] == details["voc_master_id"], how="left")


def summary_rows(*matches: str) -> Column:
    """Rows that a case takes in the summary: a side without a match gives one."""
    rows = [F.greatest(F.coalesce(F.col(name), F.lit(0)), F.lit(1)).cast("bigint") for name in matches]
    return reduce(mul, rows)


def summary_fanout(tables: CaseTables, prefix: str = "C") -> DataFrame:
    """Prefix cases that the summary repeats: detail, mapping and status match counts."""
    cases = tables.cases.where(prefix_match("voc_no", prefix)).select("id", "status", *CASE_TAXONOMY_KEYS)
    details = tables.case_details.groupBy("voc_master_id").agg(F.count(F.lit(1)).alias("detail_rows"))
    counts = ("detail_rows", "mapping_rows", "status_rows")
    return (match_counts(cases, details, tables)
            .select("id", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in counts],
                    summary_rows(*counts).alias("summary_rows"))
            .where(F.col("summary_rows") > 1))


def refresh_plan(tables: CaseTables, since: datetime, prefix: str = "C") -> DataFrame:
    """What a refresh of the summary as of ``since`` would replace, one row per changed prefix case.

    Returns id, voc_no, the causes (edited, noted, detail_changed), stored_rows (rows that the
    summary of the cases and details created up to ``since`` has for it) and new_rows (rows that
    would be written). Both come from match counts, without building any summary row.
    """
    since_lit = ntz(since)
    details = tables.case_details.groupBy("voc_master_id").agg(
        F.count(F.lit(1)).alias("detail_rows"), F.count_if(F.col("created_at") <= since_lit).alias("old_detail_rows"),
        F.max(F.col("updated_at") > since_lit).alias("detail_changed"))
    noted = (tables.tracking_notes.where(F.col("created_at") > since_lit).select(F.col("voc_master_id").alias("id"))
             .distinct().withColumn("noted", F.lit(True)))
    cases = tables.cases.where(prefix_match("voc_no", prefix)).select(
        "id", "voc_no", "status", "created_at", (F.col("updated_at") > since_lit).alias("edited"), *CASE_TAXONOMY_KEYS)
    flags = ("edited", "noted", "detail_changed")
    old_rows = summary_rows("old_detail_rows", "mapping_rows", "status_rows")
    return (match_counts(cases, details, tables).join(noted, on="id", how="left")
            .select("id", "voc_no", *[F.coalesce(F.col(n), F.lit(False)).alias(n) for n in flags],
                    F.when(F.col("created_at") <= since_lit, old_rows).otherwise(0).alias("stored_rows"),
                    summary_rows("detail_rows", "mapping_rows", "status_rows").alias("new_rows"))
            .where("edited or noted or detail_changed"))


# DuckDB statement of the flagship summary over the stored tables, used by the tests.
CASE_SUMMARY_SQL = """
WITH latest AS (
  SELECT voc_master_id, detail, created_at FROM (
    SELECT voc_master_id, detail, created_at,
           row_number() OVER (PARTITION BY voc_master_id ORDER BY created_at DESC, id DESC) AS rn
    FROM tracking_notes) WHERE rn = 1)
SELECT c.voc_no, m.cc_code,
       concat_ws(' > ', m.request_type_name, m.topic_name, m.issue_name, m.sub_issue_name) AS "desc",
       c.status, s.cc_maping, l.detail, l.created_at
FROM cases c
LEFT JOIN case_details d ON c.id = d.voc_master_id
LEFT JOIN taxonomy_map m ON c.request_type = m.request_type_id AND c.topic = m.topic_id
                        AND c.issue = m.issue_id AND c.sub_issue = m.sub_issue_id
LEFT JOIN status_map s ON s.status_en = c.status
LEFT JOIN latest l ON l.voc_master_id = c.id
WHERE c.voc_no LIKE 'C%'
"""

# DuckDB statement of the per-case payload (lowest mapping id, then lowest status id).
CASE_PAYLOAD_SQL = """
WITH latest AS (
  SELECT voc_master_id, detail, created_at FROM (
    SELECT voc_master_id, detail, created_at,
           row_number() OVER (PARTITION BY voc_master_id ORDER BY created_at DESC, id DESC) AS rn
    FROM tracking_notes) WHERE rn = 1),
joined AS (
  SELECT c.id, c.voc_no, m.cc_code,
         concat_ws(' > ', m.request_type_name, m.topic_name, m.issue_name, m.sub_issue_name) AS "desc",
         c.status, s.cc_maping, l.detail, l.created_at,
         row_number() OVER (PARTITION BY c.id ORDER BY m.id NULLS LAST, s.id NULLS LAST) AS rn
  FROM cases c
  LEFT JOIN taxonomy_map m ON c.request_type = m.request_type_id AND c.topic = m.topic_id
                          AND c.issue = m.issue_id AND c.sub_issue = m.sub_issue_id
  LEFT JOIN status_map s ON s.status_en = c.status
  LEFT JOIN latest l ON l.voc_master_id = c.id)
SELECT id, voc_no, cc_code, "desc", status, cc_maping, detail, created_at FROM joined WHERE rn = 1
"""

# DuckDB statement of the refresh plan: counts of joined rows, before and after.
SUMMARY_REFRESH_PLAN_SQL = """
WITH matched AS (
  SELECT c.id, c.created_at, d.id AS detail_id, d.created_at AS detail_created_at
  FROM cases c
  LEFT JOIN case_details d ON c.id = d.voc_master_id
  LEFT JOIN taxonomy_map m ON c.request_type = m.request_type_id AND c.topic = m.topic_id
                          AND c.issue = m.issue_id AND c.sub_issue = m.sub_issue_id
  LEFT JOIN status_map s ON s.status_en = c.status),
stored AS (
  SELECT c.id, count(*) AS n
  FROM cases c
  LEFT JOIN (SELECT * FROM case_details WHERE created_at <= TIMESTAMP '2026-06-01') d ON c.id = d.voc_master_id
  LEFT JOIN taxonomy_map m ON c.request_type = m.request_type_id AND c.topic = m.topic_id
                          AND c.issue = m.issue_id AND c.sub_issue = m.sub_issue_id
  LEFT JOIN status_map s ON s.status_en = c.status
  WHERE c.created_at <= TIMESTAMP '2026-06-01' GROUP BY c.id),
written AS (SELECT id, count(*) AS n FROM matched GROUP BY id),
flagged AS (
  SELECT id, voc_no, updated_at > TIMESTAMP '2026-06-01' AS edited,
         id IN (SELECT voc_master_id FROM tracking_notes WHERE created_at > TIMESTAMP '2026-06-01') AS noted,
         id IN (SELECT voc_master_id FROM case_details WHERE updated_at > TIMESTAMP '2026-06-01') AS detail_changed
  FROM cases WHERE voc_no LIKE 'C%')
SELECT f.*, coalesce(stored.n, 0) AS stored_rows, written.n AS new_rows
FROM flagged f JOIN written USING (id) LEFT JOIN stored USING (id) WHERE edited OR noted OR detail_changed
"""
