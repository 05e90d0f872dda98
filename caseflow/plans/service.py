"""The sync service as a whole: sending to an endpoint at a set pace, a round of rescue,
dispatcher and worker on shared state, replays of past months, and a check of what the partner holds.

Every step starts from what the step before stored, so each job can be stopped between two steps
and go on from there, also in another process.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions.predicates import ERROR, IN_PROGRESS, ntz, prefix_match, success_code, sync_due
from caseflow.functions.render import soap_envelope
from caseflow.operators.delivery import outcome_label
from caseflow.operators.relational import keyed_update, latest_per_key
from caseflow.plans import dispatch
from caseflow.plans.dispatch import STATE_COLUMNS, SYNC_COLUMNS, current_cases
from caseflow.plans.queue import decoded_messages
from caseflow.plans.summary import coded_cases, noted_payloads, selected_payloads
from caseflow.plans.worker import RESULT_COLUMNS, worker_pass
from caseflow.sources import transport as tx
from caseflow.sources.store import TableStore
from caseflow.sources.tables import CaseTables

LEAST_SECONDS_PER_CASE = 10.0


# --- sending claimed cases to an endpoint -----------------------------------------------------

def deliver_claimed(tables: CaseTables, store: TableStore, receiver, now: datetime,
                    least_seconds: float = LEAST_SECONDS_PER_CASE, partitions: int = 1) -> DataFrame:
    """Send every claimed case once and settle it; return the stored delivery log.

    ``receiver`` is an ``HttpReceiver`` with its address and timeout, or a stand-in that answers
    with each case's latest recorded answer; without one nothing is sent. ``least_seconds`` is
    the time that each case takes at least, failures included, shared by all ``partitions``.

    The log holds size and SHA-256 of the bytes sent and the answer. Outcomes become the sync
    state, so when the job runs again, it sends only what was claimed since.
    """
    if receiver is None:
        raise ValueError("a receiver is needed to send cases")
    state = current_cases(tables, store).select(*STATE_COLUMNS)
    claimed = store.write("claimed", state.where(F.col("last_run_status") == IN_PROGRESS).select("id", "last_run_date"))
    envelopes = selected_payloads(claimed.select("id"), tables).select("id", soap_envelope(escape=True).alias("envelope"))
    requests = envelopes.join(claimed, on="id").select(
        "id", "envelope", F.octet_length("envelope").cast("bigint").alias("envelope_bytes"),
        F.sha2("envelope", 256).alias("envelope_sha256"),
        F.concat_ws(":", "id", "last_run_date").alias("idempotency_key"))
    if isinstance(receiver, tx.RecordedReceiver):
        attempts = tables.send_results.join(
            claimed.select(F.col("id").alias("voc_master_id")), on="voc_master_id", how="left_semi")
        requests = requests.join(dispatch.recorded_answers(attempts, "id"), on="id", how="left")
    log = store.write("delivery_log", tx.deliver(
        requests, receiver, ["id", "envelope_bytes", "envelope_sha256"], partitions=partitions,
        min_interval_s=least_seconds).withColumn("outcome", outcome_label()))
    settled = log.select("id", F.col("outcome").alias("last_run_status"),
                         F.coalesce("finished_at", ntz(now)).alias("last_run_date"))
    store.write("sync_state", keyed_update(state, settled, "id", SYNC_COLUMNS)[0])
    return log


ENDPOINT_DELIVERY_COLUMNS = ("id", "envelope_bytes", "envelope_sha256", "http_status", "error", "outcome")


# --- one round of rescue, dispatcher and worker --------------------------------------------------

OUTBOX_SCHEMA = T.StructType([
    T.StructField("voc_master_id", T.StringType()), T.StructField("voc_no", T.StringType()),
    T.StructField("payload", T.StringType()), T.StructField("msg_id", T.LongType()),
    T.StructField("enqueued_at", T.TimestampNTZType()), T.StructField("source", T.StringType()),
    T.StructField("batch_id", T.LongType())])

POSITION_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType())])


def consume_outbox(tables: CaseTables, store: TableStore, now: datetime, receiver=None) -> DataFrame:
    """Let the worker take every stored work item that it has not taken yet, in order of the batches.

    The store keeps the last batch that the worker finished. A run that stopped after sending goes
    on from the stored answers instead of sending again. Returns one row per item: source,
    case_id, triage and outcome.
    """
    outbox = store.read_or_empty("outbox", OUTBOX_SCHEMA)
    done = store.read_or_empty("outbox_position", POSITION_SCHEMA).agg(F.max("batch_id")).first()[0] or 0
    last = outbox.where(F.col("batch_id") > done).agg(F.max("batch_id")).first()[0] or done
    items = outbox.where((F.col("batch_id") > done) & (F.col("batch_id") <= last))
    answers = None
    if receiver is None:
        attempts = tables.send_results.join(items.select("voc_master_id"), on="voc_master_id", how="left_semi")
        recorded = dispatch.recorded_answers(attempts, "voc_master_id")
        answers = items.select("msg_id", "voc_master_id").join(recorded, on="voc_master_id", how="left").select(
            "msg_id", F.when(F.col(tx.RECORDED_PRESENT), F.col(tx.RECORDED_STATUS)).otherwise(200).alias(tx.RECORDED_STATUS),
            tx.RECORDED_ERROR, ntz(now).alias(tx.RECORDED_FINISHED), F.lit(True).alias(tx.RECORDED_PRESENT))
    state = current_cases(tables, store).select(*STATE_COLUMNS)
    results, transitions = worker_pass(decoded_messages(items), state, tables, store, now, receiver, answers,
                                       tag=f"outbox_{last}", resume=last > done, order=("batch_id", "msg_id"))
    taken = store.write("worker_results", results.select(*RESULT_COLUMNS).join(items.select("msg_id", "source"), on="msg_id"))
    if last > done:
        store.write("sync_state", keyed_update(state, transitions, "id", SYNC_COLUMNS)[0])
        store.write("outbox_position", tables.spark.createDataFrame([(last,)], POSITION_SCHEMA))
    return taken.select("source", "case_id", "triage", "outcome")


def service_round(tables: CaseTables, store: TableStore, now: datetime, prefix: str = "C",
                  timeout: timedelta = timedelta(minutes=15), receiver=None) -> DataFrame:
    """Rescue stuck cases, dispatch all due ones, then let the worker take both kinds of items.

    A rescued case is still in flight and so is dispatched too; the worker sends it for the
    rescue item, which comes first, and finds it settled at the other.
    """
    dispatch.rescue_stuck(tables, store, now, timeout)
    dispatch.dispatch(tables, store, now, prefix, limit=None)
    return consume_outbox(tables, store, now, receiver)


# --- replay of past months -------------------------------------------------------------------------

ROWS_PER_BUCKET = 250_000

def month_starts(first: datetime, last: datetime) -> list[datetime]:
    """The first of every month from ``first`` to ``last``, both included."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [datetime(m // 12, m % 12 + 1, 1) for m in months]


@dataclass
class ReplayTables:
    """What the passes of a replay read, all in buckets by case."""

    cases: DataFrame
    notes: DataFrame
    answers: DataFrame
    buckets: int


def replay_tables(tables: CaseTables, store: TableStore, passes: Sequence[datetime], prefix: str = "C") -> ReplayTables:
    """Bring together once what belongs to a case, so that no pass has to shuffle it again.

    Of the notes and answers of a case only the latest before each pass can count.
    """
    def first_pass(time: str) -> Column:
        return reduce(add, [(F.col(time) > ntz(at)).cast("int") for at in passes])

    # A task reads one bucket, so the number of buckets grows with the tables.
    buckets = max(4, (tables.cases.count() + tables.tracking_notes.count()) // ROWS_PER_BUCKET)

    def kept(name: str, rows: DataFrame, key: str) -> DataFrame:
        return store.write_buckets(name, rows.repartition(buckets, key), key, buckets)

    notes = tables.tracking_notes.where(F.col("created_at") <= ntz(passes[-1])).select(
        "id", "voc_master_id", "detail", "created_at", first_pass("created_at").alias("pass"))
    answers = tables.send_results.where((F.col("started_at") <= ntz(passes[-1])) & F.col("voc_master_id").isNotNull())
    return ReplayTables(
        kept("replay_cases", coded_cases(tables.cases.where(prefix_match("voc_no", prefix)), tables), "id"),
        kept("replay_notes", latest_per_key(notes, ["voc_master_id", "pass"], [
            F.col(name).desc() for name in ("created_at", "id", "detail")]).drop("pass"), "voc_master_id"),
        kept("replay_answers", answers.groupBy(F.col("voc_master_id").alias("id"), first_pass("started_at").alias("pass"))
             .agg(F.max(F.struct("started_at", "attempt_id", "http_status")).alias("news")).drop("pass"), "id"), buckets)


def replay_pass(replay: ReplayTables, store: TableStore, state: DataFrame, since: datetime | None, at: datetime) -> DataFrame:
    """One pass of the replay: from the stored ``state``, send what was due at ``at``, store the new state.

    Only notes and answers up to ``at`` count. The answer that came after ``since``, the pass
    before, is added to the latest one that the state keeps of each case.
    """
    started = F.col("news.started_at")
    news = replay.answers.where(started <= ntz(at) if since is None else (started <= ntz(at)) & (started > ntz(since)))
    edited_at = F.when(F.col("updated_at") <= ntz(at), F.col("updated_at")).otherwise(F.col("created_at"))
    reason = F.when(F.col("created_at") <= ntz(at), F.when(F.col("sent_at").isNull(), "never_sent")
                    .when(F.col("outcome") == ERROR, "retry_error").when(F.col("sent_at") < edited_at, "edited"))
    picked = store.write_buckets("replay_state", state.join(news, on="id", how="left").select(
        "id", "created_at", "updated_at", "outcome", "sent_at", F.greatest("answer", "news").alias("answer"),
        reason.alias("reason")), "id", replay.buckets)

    due = picked.where(F.col("reason").isNotNull()).select("id", "answer")
    notes = replay.notes.where(F.col("created_at") <= ntz(at)).join(
        due.select(F.col("id").alias("voc_master_id")), on="voc_master_id", how="left_semi")
    requests = noted_payloads(replay.cases.join(due.select("id"), on="id", how="left_semi"), notes).join(due, on="id").select(
        "id", soap_envelope(escape=True).alias("envelope"), F.concat_ws(":", "id", F.lit(at.isoformat())).alias("idempotency_key"),
        F.col("answer.http_status").alias(tx.RECORDED_STATUS), F.lit(None).cast("string").alias(tx.RECORDED_ERROR),
        ntz(at).alias(tx.RECORDED_FINISHED), F.col("answer").isNotNull().alias(tx.RECORDED_PRESENT))
    answers = store.write_buckets("replay_sends", tx.deliver(requests, tx.RecordedReceiver(default_status=200), ["id"]).select(
        "id", outcome_label().alias("now"), F.lit(True).alias("sent")), "id", replay.buckets)
    return store.write_buckets("replay_state", picked.join(answers, on="id", how="left").select(
        "id", "created_at", "updated_at", F.when(F.col("sent"), F.col("now")).otherwise(F.col("outcome")).alias("outcome"),
        F.when(F.col("sent"), ntz(at)).otherwise(F.col("sent_at")).alias("sent_at"), "answer", "reason"), "id", replay.buckets)


def monthly_replay(tables: CaseTables, store: TableStore, passes: Sequence[datetime], prefix: str = "C") -> DataFrame:
    """Replay the sync from its first day in ``passes``; one row per send: pass_at, id, reason, outcome.

    All cases start unsent. A stopped replay can go on with ``replay_pass`` from the stored state.
    """
    nothing = F.lit(None)
    replay = replay_tables(tables, store, passes, prefix)
    state = store.write_buckets("replay_state", tables.cases.where(prefix_match("voc_no", prefix)).select(
        "id", "created_at", "updated_at", nothing.cast("string").alias("outcome"), nothing.cast("timestamp_ntz").alias("sent_at"),
        nothing.cast("struct<started_at:timestamp_ntz,attempt_id:bigint,http_status:int>").alias("answer"))
        .repartition(replay.buckets, "id"), "id", replay.buckets)
    sends = []
    for since, at in zip([None, *passes], passes):
        state = replay_pass(replay, store, state, since, at)
        sends.append(state.where(F.col("reason").isNotNull()).select(F.col("sent_at").alias("pass_at"), "id", "reason", "outcome"))
    return reduce(DataFrame.unionByName, sends)


# --- what the partner holds -----------------------------------------------------------------------

def partner_copies(tables: CaseTables, store: TableStore, prefix: str = "C") -> DataFrame:
    """For every prefix case, whether the partner's copy is absent, stale or current, and whether to
    send it again although change detection passes it over.

    Accepted sends and notes are reduced to one row per case inside each task, before any join.
    """
    accepted = (tables.send_results.where(success_code("http_status") & F.col("voc_master_id").isNotNull())
                .groupBy(F.col("voc_master_id").alias("id")).agg(F.max("started_at").alias("accepted_at")))
    noted = tables.tracking_notes.groupBy(F.col("voc_master_id").alias("id")).agg(F.max("created_at").alias("noted_at"))
    cases = current_cases(tables, store).where(prefix_match("voc_no", prefix))
    copy = (F.when(F.col("accepted_at").isNull(), "absent")
            .when(F.greatest("updated_at", "noted_at") > F.col("accepted_at"), "stale").otherwise("current"))
    return (cases.select("id", "voc_no", "updated_at", sync_due().alias("due"))
            .join(accepted, on="id", how="left").join(noted, on="id", how="left")
            .withColumn("partner_copy", copy)
            .select("id", "voc_no", "accepted_at", "partner_copy",
                    ((F.col("partner_copy") != "current") & ~F.col("due")).alias("resend")))


def partner_resync(tables: CaseTables, store: TableStore, now: datetime, prefix: str = "C") -> DataFrame:
    """Claim and queue again the cases whose outdated copy would otherwise stay with the partner."""
    copies = store.write("partner_copies", partner_copies(tables, store, prefix))
    resend = copies.where("resend").select("id", "voc_no")
    claimed = dispatch.claim(current_cases(tables, store), resend, now)
    store.write("sync_state", dispatch.sync_state(claimed))
    dispatch.outbox_append(resend, store, dispatch.next_batch(store), queued_at=now, source="resync")
    return copies


# DuckDB statements of the same results, used by the tests.
PARTNER_RESYNC_SQL = """
WITH accepted AS (
  SELECT voc_master_id AS id, max(started_at) AS accepted_at FROM send_results
  WHERE http_status BETWEEN 200 AND 299 GROUP BY 1),
copies AS (
  SELECT c.id, c.voc_no, a.accepted_at,
         CASE WHEN a.accepted_at IS NULL THEN 'absent'
              WHEN c.updated_at > a.accepted_at OR EXISTS (
                SELECT 1 FROM tracking_notes n WHERE n.voc_master_id = c.id AND n.created_at > a.accepted_at) THEN 'stale'
              ELSE 'current' END AS partner_copy,
         c.last_run_date IS NOT NULL AND c.last_run_date >= c.updated_at
           AND coalesce(c.last_run_status, '') NOT IN ('ERROR', 'IN_PROGRESS') AS passed_over
  FROM cases c LEFT JOIN accepted a USING (id) WHERE c.voc_no LIKE 'C%')
SELECT id, voc_no, accepted_at, partner_copy, partner_copy <> 'current' AND passed_over AS resend FROM copies
"""

SYNC_SERVICE_ROUND_SQL = """
WITH latest AS (
  SELECT voc_master_id, arg_max_null(http_status, (started_at, attempt_id)) AS http_status
  FROM send_results WHERE voc_master_id IS NOT NULL GROUP BY voc_master_id),
items AS (
  SELECT 'rescue' AS source, id FROM cases
  WHERE last_run_status = 'IN_PROGRESS' AND last_run_date < TIMESTAMP '2026-07-10 00:00:00' - INTERVAL 15 MINUTE
  UNION ALL
  SELECT 'dispatch', id FROM cases
  WHERE voc_no LIKE 'C%' AND coalesce(last_run_date IS NULL OR last_run_date < updated_at
                                      OR last_run_status IN ('ERROR', 'IN_PROGRESS'), false)),
placed AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY source DESC) AS place FROM items)
SELECT source, id AS case_id, CASE WHEN place = 1 THEN 'ready' ELSE 'not_claimed' END AS triage,
       CASE WHEN place > 1 THEN NULL WHEN l.voc_master_id IS NULL OR l.http_status BETWEEN 200 AND 299 THEN 'COMPLETE'
            ELSE 'ERROR' END AS outcome
FROM placed LEFT JOIN latest l ON l.voc_master_id = placed.id
"""
