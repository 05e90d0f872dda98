"""Histories worked out from notes and delivery attempts.

One case can own a tenth of all notes, so nothing here gathers a case in one task: its rows are split
by time, each part is reduced on its own, and only one summary row per part meets the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.render import soap_envelope
from caseflow.operators.asof import asof_latest
from caseflow.operators.delivery import distinct_attempts
from caseflow.plans.summary import selected_payloads
from caseflow.sources.tables import CaseTables


def status_spells(notes: DataFrame, part: str = "month") -> DataFrame:
    """Runs of consecutive notes with the same status: voc_master_id, spell_no (from 1), status,
    started_at, ended_at (start of the next run, null for the last) and notes.

    Notes are taken by created_at, then id; repeated ids count once. Runs are found within each
    ``part`` of time. The last status of the part before tells whether the first run of a part goes
    on with an earlier one, and the runs counted so far give the numbers.
    """
    notes = notes.select("id", "voc_master_id", "status", "created_at").dropDuplicates(["id"])
    keys = ["voc_master_id", "part"]
    ordered = Window.partitionBy(*keys).orderBy("created_at", "id")
    changed = (F.row_number().over(ordered) == 1) | ~F.col("status").eqNullSafe(F.lag("status").over(ordered))
    runs = (notes.withColumn("part", F.date_trunc(part, "created_at")).withColumn("changed", changed)
            .withColumn("run", F.count_if("changed").over(ordered))
            .groupBy(*keys, "run").agg(F.first("status").alias("status"), F.min("created_at").alias("started_at"),
                                       F.count("*").alias("notes")))

    edges = F.struct("run", "status")
    parts = runs.groupBy(*keys).agg(F.min(edges).alias("first"), F.max(edges).alias("last"))
    before = Window.partitionBy("voc_master_id").orderBy("part")
    goes_on = F.lag("last").over(before).isNotNull() & F.col("first.status").eqNullSafe(F.lag("last.status").over(before))
    parts = (parts.withColumn("goes_on", goes_on.cast("long")).select(
        *keys, "goes_on", (F.sum(F.col("last.run") - F.col("goes_on")).over(before) - F.col("last.run")).alias("shift")))

    # A run counts towards its spell, and where it begins one, it ends the spell before.
    spell = F.col("run") + F.col("shift")
    starts = (F.col("run") > 1) | (F.col("goes_on") == 0)
    nothing = F.lit(None).cast("timestamp_ntz")
    facts = F.array(F.struct(spell.alias("spell_no"), "status", "started_at", nothing.alias("ended_at"), "notes"),
                    F.struct((spell - 1).alias("spell_no"), F.lit(None).cast("string").alias("status"), nothing.alias("started_at"),
                             F.when(starts, F.col("started_at")).alias("ended_at"), F.lit(0).cast("long").alias("notes")))
    return (runs.join(parts, on=keys).select("voc_master_id", F.inline(facts))
            .groupBy("voc_master_id", "spell_no").agg(
                F.max("status").alias("status"), F.min("started_at").alias("started_at"),
                F.min("ended_at").alias("ended_at"), F.sum("notes").alias("notes"))
            .where("notes > 0"))


def attempt_payloads(tables: CaseTables) -> DataFrame:
    """The envelope that each delivery attempt carried, as size and SHA-256, with the note known then.

    Notes written later never count; all other values are those of today. An envelope is rendered
    once for each case and note and shared by the attempts that carried it. Attempts without a known
    case have only attempt_id and http_status.
    """
    attempts = distinct_attempts(tables.send_results).select("attempt_id", "http_status", "voc_master_id", "started_at")
    known = attempts.join(tables.cases.select(F.col("id").alias("voc_master_id")), on="voc_master_id", how="left_semi")
    notes = tables.tracking_notes.select("voc_master_id", F.col("id").alias("note_id"), "created_at")
    carried = asof_latest(known.withColumn("_left_id", F.col("attempt_id")), notes, "voc_master_id", "started_at",
                          "created_at", ["note_id"], []).select("attempt_id", "voc_master_id", F.col("asof.note_id").alias("note_id"))

    pairs = carried.select("voc_master_id", "note_id").distinct()
    texts = tables.tracking_notes.select(F.col("id").alias("note_id"), "detail").dropDuplicates(["note_id"])
    cases = selected_payloads(pairs.select(F.col("voc_master_id").alias("id")), tables,
                              tables.tracking_notes.where(F.lit(False))).drop("detail").withColumnRenamed("id", "voc_master_id")
    rendered = (pairs.join(texts, on="note_id", how="left").join(cases, on="voc_master_id")
                .select("voc_master_id", "note_id", soap_envelope(escape=False).alias("envelope"))
                .select(F.col("voc_master_id").alias("_case"), F.col("note_id").alias("_note"),
                        F.octet_length("envelope").cast("bigint").alias("envelope_bytes"), F.sha2("envelope", 256).alias("envelope_sha256")))
    sent = carried.join(rendered, (F.col("voc_master_id") == F.col("_case")) & F.col("note_id").eqNullSafe(F.col("_note")))
    return attempts.select("attempt_id", "http_status").join(
        sent.select("attempt_id", "note_id", "envelope_bytes", "envelope_sha256"), on="attempt_id", how="left")


# DuckDB statements of the same results, used by the tests.
CASE_STATUS_HISTORY_SQL = """
WITH notes AS (SELECT DISTINCT ON (id) id, voc_master_id, status, created_at FROM tracking_notes),
marked AS (
  SELECT *, coalesce(status IS DISTINCT FROM lag(status) OVER w OR row_number() OVER w = 1, true) AS starts
  FROM notes WINDOW w AS (PARTITION BY voc_master_id ORDER BY created_at, id)),
numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY voc_master_id ORDER BY created_at, id) AS spell_no FROM marked),
spells AS (
  SELECT voc_master_id, spell_no, any_value(status) AS status, min(created_at) AS started_at, count(*) AS notes
  FROM numbered GROUP BY ALL)
SELECT voc_master_id, spell_no, status, started_at,
       lead(started_at) OVER (PARTITION BY voc_master_id ORDER BY spell_no) AS ended_at, notes FROM spells
"""
