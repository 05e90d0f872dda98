"""The lookups that enrich a case: detail rows, taxonomy code and path, partner status
code and latest tracking note.

All four are left outer equi-joins on the case, so a case without a match keeps one row
with nulls. The taxonomy and status maps are small fixed code lists and are broadcast
after a size check; detail rows and notes are joined on the case id by shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.render import taxonomy_path
from caseflow.operators.relational import latest_per_key

# Case columns holding the four taxonomy keys, and the matching taxonomy map columns.
CASE_TAXONOMY_KEYS = ("request_type", "topic", "issue", "sub_issue")
MAP_TAXONOMY_KEYS = ("request_type_id", "topic_id", "issue_id", "sub_issue_id")


def taxonomy_lookup_table(taxonomy_map: DataFrame) -> DataFrame:
    """The map reduced to its keys, id, partner code and rendered path, ready to broadcast.

    Rows with a null key can never match (SQL equality), so they are dropped up front.
    """
    rows = taxonomy_map.dropna(subset=list(MAP_TAXONOMY_KEYS)).select(
        *MAP_TAXONOMY_KEYS, F.col("id").alias("mapping_id"), "cc_code",
        taxonomy_path().alias("desc"))
    return rows


def status_lookup_table(status_map: DataFrame) -> DataFrame:
    rows = status_map.where(F.col("status_en").isNotNull()).select(
        "status_en", F.col("id").alias("status_map_id"), "cc_maping")
    return rows


def taxonomy_join(cases: DataFrame, taxonomy_map: DataFrame) -> DataFrame:
    """Every matching mapping row per case, all four keys equal as exact text.

    A null on either side never matches and there is no fallback to a higher level.
    Adds ``mapping_id``, ``cc_code`` and ``desc`` ('' when no row matches).
    """
    lookup = taxonomy_lookup_table(taxonomy_map).alias("_m")
    cond = [cases[k] == F.col(f"_m.{m}") for k, m in zip(CASE_TAXONOMY_KEYS, MAP_TAXONOMY_KEYS)]
    joined = cases.join(lookup, on=cond, how="left")
    return joined.select(cases["*"], F.col("_m.mapping_id").alias("mapping_id"),
                         F.col("_m.cc_code").alias("cc_code"),
                         F.coalesce(F.col("_m.desc"), F.lit("")).alias("desc"))


def status_join(cases: DataFrame, status_map: DataFrame) -> DataFrame:
    """Every status map row whose ``status_en`` equals the case status (exact text)."""
    lookup = status_lookup_table(status_map)
    joined = cases.join(lookup, on=cases["status"] == lookup["status_en"], how="left")
    return joined.drop("status_en")


def latest_notes(tracking_notes: DataFrame) -> DataFrame:
    """The newest note per case id: greatest ``created_at``, ties by greatest note id.

    Columns ``voc_master_id``, ``note_id``, ``detail``, ``created_at``. Exact repeated
    rows give the same winner, so they do not change the result.
    """
    notes = tracking_notes.select("voc_master_id", F.col("id").alias("note_id"),
                                  "detail", "created_at")
    return latest_per_key(notes, ["voc_master_id"],
                          [F.col("created_at").desc_nulls_first(),
                           F.col("note_id").desc_nulls_first(),
                           F.col("detail").desc_nulls_first()])


def latest_note_join(cases: DataFrame, tracking_notes: DataFrame) -> DataFrame:
    """Attach ``detail`` and ``created_at`` of each case's newest note (null without)."""
    notes = latest_notes(tracking_notes).select(
        F.col("voc_master_id").alias("_note_case"), "detail",
        F.col("created_at").alias("note_created_at"))
    joined = cases.join(notes, on=cases["id"] == notes["_note_case"], how="left")
    return joined.drop("_note_case")


def detail_join(cases: DataFrame, case_details: DataFrame) -> DataFrame:
    """Repeat each case once per detail row (once when it has none); adds no column."""
    details = case_details.select(F.col("voc_master_id").alias("_detail_case"))
    joined = cases.join(details, on=cases["id"] == details["_detail_case"], how="left")
    return joined.drop("_detail_case")


def detail_counts(case_details: DataFrame) -> DataFrame:
    """Detail rows per case id (repeats counted), aggregated before any join."""
    return case_details.groupBy("voc_master_id").agg(F.count(F.lit(1)).alias("detail_rows"))
