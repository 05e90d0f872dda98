"""Dispatcher and sync-state jobs: select due cases, claim them, queue work items, settle
delivery outcomes, release or rescue claims, and run whole sync passes.

Sync state lives in two columns of the case (``last_run_status``, ``last_run_date``).
Parquet cannot update rows, so each job writes a new version of the sync state table (one row
per case) to its store, returns a scan of what it wrote, and starts from the version before. The rows a job claims are fixed once
(checkpointed or written) before anything is claimed or queued, so the claim and the
work items cover exactly the same cases.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions.messages import encode_work_item
from caseflow.functions.predicates import (
    COMPLETE, ERROR, IN_PROGRESS, ntz, prefix_match, success_code, sync_due)
from caseflow.functions.render import soap_envelope
from caseflow.operators.delivery import latest_attempt_per_case, outcome_label
from caseflow.operators.relational import dense_ids, keyed_update
from caseflow.plans.queue import decoded_messages
from caseflow.plans.summary import selected_payloads
from caseflow.sources import transport as tx
from caseflow.sources.store import TableStore
from caseflow.sources.tables import CaseTables

STATE_COLUMNS = ("id", "last_run_status", "last_run_date")
SYNC_COLUMNS = ["last_run_status", "last_run_date"]


def sync_state(cases: DataFrame) -> DataFrame:
    return cases.select(*STATE_COLUMNS)


def current_cases(tables: CaseTables, store: TableStore) -> DataFrame:
    """The cases with the sync state that the last job on this store left.

    Cases that are new since then keep the state of the case table.
    """
    if not store.exists("sync_state"):
        return tables.cases
    state = store.read("sync_state").dropDuplicates(["id"])
    return keyed_update(tables.cases, state, "id", SYNC_COLUMNS)[0]


def due_selection(cases: DataFrame, prefix: str = "C") -> DataFrame:
    return cases.where(prefix_match("voc_no", prefix) & sync_due())


def oldest_first(due: DataFrame, limit: int | None) -> DataFrame:
    """The ``limit`` oldest due cases (all when ``limit`` is None) with ``queue_order``.

    A limit runs as a top-k (each task keeps its own best ``limit``); the whole backlog
    is numbered with partition offsets, never on a single task.
    """
    rows = due.select("id", "voc_no", "updated_at")
    order = [F.col("updated_at").asc(), F.col("id").asc()]
    if limit is None:
        return dense_ids(rows, order, id_col="queue_order")
    head = rows.orderBy(*order).limit(limit)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return head.withColumn("queue_order", rank).checkpoint()


def claim(cases: DataFrame, picked: DataFrame, now: datetime) -> DataFrame:
    """Cases with the picked ones set to in flight at ``now`` (one shared instant)."""
    changes = picked.select("id", F.lit(IN_PROGRESS).alias("last_run_status"),
                            ntz(now).alias("last_run_date"))
    updated, _ = keyed_update(cases, changes, "id", SYNC_COLUMNS)
    return updated


def claim_due(cases: DataFrame, prefix: str, now: datetime) -> DataFrame:
    """Cases with every due prefix case set to in flight at ``now``, decided row by row."""
    due = prefix_match("voc_no", prefix) & sync_due()
    return cases.withColumns({
        "last_run_status": F.when(due, F.lit(IN_PROGRESS)).otherwise(F.col("last_run_status")),
        "last_run_date": F.when(due, ntz(now)).otherwise(F.col("last_run_date"))})


def outbox_rows(picked: DataFrame, batch_id: int) -> DataFrame:
    """One work item per picked case, payload ``{"vocMasterId":id,"vocNo":voc_no}``."""
    return picked.select(F.lit(batch_id).cast("bigint").alias("batch_id"),
                         F.col("id").alias("voc_master_id"), "voc_no",
                         encode_work_item("id", "voc_no").alias("payload"))


def next_batch(store: TableStore, name: str = "outbox") -> int:
    """One more than the highest batch id with items in the outbox."""
    if not store.exists(name):
        return 1
    return 1 + (store.read(name).agg(F.max("batch_id")).first()[0] or 0)


def outbox_append(picked: DataFrame, store: TableStore, batch_id: int, name: str = "outbox",
                  queued_at: datetime | None = None, source: str = "dispatch") -> DataFrame:
    """Write the work items of ``picked`` as batch ``batch_id`` of the outbox.

    The outbox is partitioned by batch; writing a batch again replaces only that batch, and
    empties it when nothing is picked. Each item is stored with a message id made from its batch
    and case, its queueing time (by default the current one) and the ``source`` that queued it,
    for ``queued_items``.
    Returns the rows of the batch as stored.
    """
    rows = outbox_rows(picked, batch_id)
    stored = rows.select("*", F.xxhash64("batch_id", "voc_master_id").alias("msg_id"),
                         (F.localtimestamp() if queued_at is None else ntz(queued_at)).alias("enqueued_at"),
                         F.lit(source).alias("source"))
    store.replace_batch(name, stored.drop("batch_id"), batch_id)
    return store.read_partition(name, stored, "batch_id", batch_id).select(*rows.columns)


def queued_items(store: TableStore, name: str = "outbox") -> DataFrame:
    """All work items of the outbox in the form that the worker reads."""
    return store.read(name).select("msg_id", "enqueued_at", "payload")


def dispatch(tables: CaseTables, store: TableStore, now: datetime, prefix: str = "C",
             limit: int | None = 5, batch_id: int | None = None) -> DataFrame:
    """One dispatcher pass: pick the oldest due cases, claim them, then queue them.

    The claim is written before the work items, so a worker never sees an item whose
    case is not yet in flight. Nothing is written when no case is due. Without ``batch_id``
    the items become a new batch.
    """
    cases = current_cases(tables, store)
    picked = oldest_first(due_selection(cases, prefix), limit)
    if picked.isEmpty():
        return picked
    claimed = claim_due(cases, prefix, now) if limit is None else claim(cases, picked, now)
    store.write("sync_state", sync_state(claimed))
    outbox_append(picked.select("id", "voc_no"), store, batch_id or next_batch(store), queued_at=now)
    return picked


def claim_cases(tables: CaseTables, store: TableStore, now: datetime,
                prefix: str = "C") -> DataFrame:
    """Claim every due prefix case; store and return the new sync state of all cases."""
    return store.write("sync_state", sync_state(claim_due(current_cases(tables, store), prefix, now)))


def release_claims(tables: CaseTables, store: TableStore) -> DataFrame:
    """Reset the sync state of every in-flight case to null (due again)."""
    free = F.coalesce(F.col("last_run_status") != IN_PROGRESS, F.lit(True))
    return store.write("sync_state", sync_state(current_cases(tables, store)).withColumns(
        {name: F.when(free, F.col(name)) for name in SYNC_COLUMNS}))


def rescue_stuck(tables: CaseTables, store: TableStore, now: datetime,
                 timeout: timedelta = timedelta(minutes=15),
                 batch_id: int | None = None) -> DataFrame:
    """Re-queue cases in flight for longer than ``timeout`` and restart their clock.

    Without ``batch_id`` the items become a new batch of the outbox.
    """
    cases = current_cases(tables, store)
    stuck = (F.col("last_run_status") == IN_PROGRESS) & (F.col("last_run_date") < ntz(now - timeout))
    rescued = store.write("rescued", cases.where(stuck).select(
        "id", "voc_no", F.col("last_run_date").alias("stuck_since")))
    store.write("sync_state", sync_state(cases).withColumn(
        "last_run_date", F.when(stuck, ntz(now)).otherwise(F.col("last_run_date"))))
    outbox_append(rescued.select("id", "voc_no"), store, batch_id or next_batch(store), queued_at=now,
                  source="rescue")
    return rescued


def delivery_outcomes(send_results: DataFrame) -> DataFrame:
    """Outcome per case from its latest attempt: status and stamp (finish, else start)."""
    latest = latest_attempt_per_case(send_results)
    return latest.select(
        F.col("voc_master_id").alias("id"), outcome_label().alias("last_run_status"),
        F.coalesce("finished_at", "started_at").alias("last_run_date"))


def settle_outcomes(tables: CaseTables, store: TableStore) -> DataFrame:
    """Write delivery outcomes onto the cases; unknown case keys go to the rejects."""
    updated, rejects = keyed_update(current_cases(tables, store), delivery_outcomes(tables.send_results),
                                    "id", SYNC_COLUMNS)
    store.write("rejected_outcomes", rejects)
    return store.write("sync_state", sync_state(updated))


def recorded_answers(send_results: DataFrame, key: str) -> DataFrame:
    """The recorded answer per ``key`` column value for the stand-in receiver."""
    latest = latest_attempt_per_case(send_results)
    return latest.select(F.col("voc_master_id").alias(key),
                         F.col("http_status").alias(tx.RECORDED_STATUS),
                         F.col("error").alias(tx.RECORDED_ERROR),
                         F.col("finished_at").alias(tx.RECORDED_FINISHED),
                         F.lit(True).alias(tx.RECORDED_PRESENT))


def sync_cycle(tables: CaseTables, store: TableStore, now: datetime, prefix: str = "C",
               limit: int | None = None, receiver=None, batch_id: int | None = None) -> DataFrame:
    """One incremental sync pass; returns the new sync state of every case.

    Select due cases (oldest first, up to ``limit``), write the claim, queue one work
    item each, render and deliver each envelope once, store the answers, then settle:
    'COMPLETE' for a 2xx answer, else 'ERROR', stamped ``now``. The default receiver
    answers with each case's latest recorded status, or 200 without a record. A later pass
    on the same store sends only cases that failed, were edited or are new. Each pass is a
    batch of its own, which its idempotency keys name too.
    """
    cases = current_cases(tables, store)
    batch_id = batch_id or next_batch(store)
    due = due_selection(cases, prefix)
    picked = (oldest_first(due, limit) if limit is not None
              else due.select("id", "voc_no", "updated_at")).checkpoint()
    claimed = store.write("sync_state", sync_state(
        claim_due(cases, prefix, now) if limit is None else claim(cases, picked, now)))
    outbox_append(picked.select("id", "voc_no"), store, batch_id, queued_at=now)

    requests = selected_payloads(picked.select("id"), tables).select(
        "id", soap_envelope(escape=True).alias("envelope"),
        F.concat_ws(":", F.col("id"), F.lit(str(batch_id))).alias("idempotency_key"))
    if receiver is None:
        receiver = tx.RecordedReceiver(default_status=200)
        attempts = tables.send_results.join(
            picked.select(F.col("id").alias("voc_master_id")), on="voc_master_id", how="left_semi")
        requests = requests.join(recorded_answers(attempts, "id"), on="id", how="left")
    answers = store.write("send_answers", tx.deliver(requests, receiver, ["id"]))
    outcomes = answers.select(
        "id", outcome_label("http_status").alias("last_run_status"),
        ntz(now).alias("last_run_date"))
    settled, _ = keyed_update(claimed, outcomes, "id", SYNC_COLUMNS)
    return store.write("sync_state", settled)


def replay_sync_state(tables: CaseTables) -> DataFrame:
    """Rebuild each case's sync state from the history of claims and delivery results.

    Claims come from the queue (every message naming a case by UUID, 'IN_PROGRESS' at its
    queueing time); settles from the receiver's answers (finished attempts, 'COMPLETE' or
    'ERROR' at their finish). The latest transition per case wins: by time, then a settle
    over a claim, then the higher message or attempt id. One ``max`` over a struct per
    case, aggregated map-side, so a hot case is reduced inside each task.
    """
    claims = (decoded_messages(tables.work_items)
              .select(F.col("_d.case_id").alias("case_id"),
                      F.struct(F.col("enqueued_at").alias("at"), F.lit(0).alias("kind"),
                               F.col("msg_id").alias("seq"),
                               F.lit(IN_PROGRESS).alias("status")).alias("t"))
              .where(F.col("case_id").isNotNull()))
    settles = (tables.send_results.dropDuplicates(["attempt_id"])
               .where(F.col("voc_master_id").isNotNull() & F.col("finished_at").isNotNull())
               .select(F.col("voc_master_id").alias("case_id"),
                       F.struct(F.col("finished_at").alias("at"), F.lit(1).alias("kind"),
                                F.col("attempt_id").alias("seq"),
                                outcome_label("http_status").alias("status")).alias("t")))
    latest = claims.unionByName(settles).groupBy("case_id").agg(F.max("t").alias("t"))
    return latest.select("case_id", F.col("t.status").alias("last_run_status"),
                         F.col("t.at").alias("last_run_date"))


# --- repeated dispatch against a stand-in receiver -----------------------------------------

DRAIN_SCHEMA = T.StructType([
    T.StructField("round", T.IntegerType()), T.StructField("id", T.StringType()),
    T.StructField("outcome", T.StringType())])


def _simulate_rounds(start: datetime, limit: int, rounds: int):
    def simulate(head: pd.DataFrame) -> pd.DataFrame:
        head = head.sort_values(["updated_at", "id"]).reset_index(drop=True)
        status = list(head["last_run_status"])
        stamp = list(head["last_run_date"])
        updated = list(head["updated_at"])
        fails = list(head["fails"])
        out = []
        for r in range(1, rounds + 1):
            at = pd.Timestamp(start + timedelta(minutes=r))
            due = [i for i in range(len(head))
                   if pd.isna(stamp[i]) or stamp[i] < updated[i]
                   or status[i] in (ERROR, IN_PROGRESS)][:limit]
            if not due:
                break
            for i in due:
                status[i] = ERROR if fails[i] else COMPLETE
                stamp[i] = at
                out.append((r, head["id"][i], status[i]))
        return pd.DataFrame(out, columns=["round", "id", "outcome"])
    return simulate


def drain_backlog(tables: CaseTables, start: datetime, limit: int = 5, rounds: int = 50,
                  prefix: str = "C") -> DataFrame:
    """Repeat the ``limit``-case dispatch and delivery once a minute until nothing is due.

    Round r can only reach the first ``r * limit`` due cases in oldest-first order (due
    cases only leave the backlog), so the whole run touches at most ``limit * rounds``
    cases. Those are found with a distributed top-k and replayed round by round in one
    task; the stand-in receiver fails a case when its latest recorded answer is missing
    or not 2xx, and passes cases without a record.
    """
    due = due_selection(tables.cases, prefix)
    head = due.orderBy("updated_at", "id").limit(limit * rounds).select(
        "id", "updated_at", "last_run_status", "last_run_date").checkpoint()
    # The head has at most limit * rounds rows, so broadcasting its ids is bounded.
    attempts = tables.send_results.join(
        F.broadcast(head.select(F.col("id").alias("voc_master_id"))), on="voc_master_id",
        how="left_semi")
    latest = latest_attempt_per_case(attempts).select(
        F.col("voc_master_id").alias("id"), (~success_code("http_status")).alias("_fails"))
    head = head.join(latest, on="id", how="left").select(
        "*", F.coalesce(F.col("_fails"), F.lit(False)).alias("fails")).drop("_fails")
    return (head.withColumn("_run", F.lit(1)).groupBy("_run")
            .applyInPandas(lambda pdf: _simulate_rounds(start, limit, rounds)(
                pdf.drop(columns=["_run"])), DRAIN_SCHEMA))


# DuckDB statements of the dispatcher jobs at the default parameters, used by the tests.
SYNC_STATE_REPLAY_SQL = """
WITH parsed AS (
  SELECT DISTINCT ON (msg_id) msg_id, enqueued_at,
         CASE WHEN json_valid(payload) THEN payload END AS j FROM work_items),
claims AS (
  SELECT lower(json_extract_string(j, '$.vocMasterId')) AS case_id, enqueued_at AS event_at, 0 AS kind,
         msg_id AS seq, 'IN_PROGRESS' AS status
  FROM parsed
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.vocMasterId') = 'VARCHAR'
    AND regexp_full_match(lower(json_extract_string(j, '$.vocMasterId')),
        '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')),
settles AS (
  SELECT voc_master_id AS case_id, finished_at AS event_at, 1 AS kind, attempt_id AS seq,
         CASE WHEN http_status BETWEEN 200 AND 299 THEN 'COMPLETE' ELSE 'ERROR' END AS status
  FROM (SELECT DISTINCT ON (attempt_id) * FROM send_results)
  WHERE voc_master_id IS NOT NULL AND finished_at IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY event_at DESC, kind DESC, seq DESC) AS rn
  FROM (SELECT * FROM claims UNION ALL SELECT * FROM settles))
SELECT case_id, status AS last_run_status, event_at AS last_run_date FROM ranked WHERE rn = 1
"""

_DUE = """coalesce(last_run_date IS NULL OR last_run_date < updated_at
           OR last_run_status IN ('ERROR', 'IN_PROGRESS'), false)"""

DISPATCH_TICK_SQL = f"""
SELECT id, voc_no, updated_at,
       CAST(row_number() OVER (ORDER BY updated_at, id) AS INTEGER) AS queue_order
FROM cases WHERE voc_no LIKE 'C%' AND {_DUE}
ORDER BY updated_at, id LIMIT 5
"""

DISPATCH_BACKLOG_SQL = f"""
SELECT id, voc_no, updated_at, row_number() OVER (ORDER BY updated_at, id) AS queue_order
FROM cases WHERE voc_no LIKE 'C%' AND {_DUE}
"""

CLAIM_CASES_SQL = f"""
SELECT id,
       CASE WHEN voc_no LIKE 'C%' AND {_DUE} THEN 'IN_PROGRESS' ELSE last_run_status END
         AS last_run_status,
       CASE WHEN voc_no LIKE 'C%' AND {_DUE} THEN TIMESTAMP '2026-07-10 00:00:00'
            ELSE last_run_date END AS last_run_date
FROM cases
"""

RELEASE_CLAIMS_SQL = """
SELECT id,
       CASE WHEN last_run_status = 'IN_PROGRESS' THEN NULL ELSE last_run_status END AS last_run_status,
       CASE WHEN last_run_status = 'IN_PROGRESS' THEN NULL ELSE last_run_date END AS last_run_date
FROM cases
"""

RESCUE_STUCK_SQL = """
SELECT id, voc_no, last_run_date AS stuck_since FROM cases
WHERE last_run_status = 'IN_PROGRESS' AND last_run_date IS NOT NULL
  AND last_run_date < TIMESTAMP '2026-07-10 00:00:00' - INTERVAL 15 MINUTE
"""

OUTBOX_APPEND_SQL = f"""
SELECT CAST(1 AS BIGINT) AS batch_id, id AS voc_master_id, voc_no,
       '{{"vocMasterId":' || to_json(id) || ',"vocNo":' || to_json(voc_no) || '}}' AS payload
FROM cases WHERE voc_no LIKE 'C%' AND {_DUE}
"""

SETTLE_OUTCOMES_SQL = """
WITH latest AS (
  SELECT voc_master_id,
         arg_max_null(http_status, (started_at, attempt_id)) AS http_status,
         arg_max_null(coalesce(finished_at, started_at), (started_at, attempt_id)) AS stamp
  FROM send_results WHERE voc_master_id IS NOT NULL GROUP BY voc_master_id)
SELECT c.id,
       CASE WHEN l.voc_master_id IS NULL THEN c.last_run_status
            WHEN l.http_status BETWEEN 200 AND 299 THEN 'COMPLETE' ELSE 'ERROR' END AS last_run_status,
       CASE WHEN l.voc_master_id IS NULL THEN c.last_run_date ELSE l.stamp END AS last_run_date
FROM cases c LEFT JOIN latest l ON l.voc_master_id = c.id
"""

SYNC_CYCLE_SQL = f"""
WITH latest AS (
  SELECT voc_master_id, arg_max_null(http_status, (started_at, attempt_id)) AS http_status
  FROM send_results WHERE voc_master_id IS NOT NULL GROUP BY voc_master_id)
SELECT c.id,
       CASE WHEN NOT (c.voc_no LIKE 'C%' AND {_DUE}) THEN c.last_run_status
            WHEN l.voc_master_id IS NULL OR l.http_status BETWEEN 200 AND 299 THEN 'COMPLETE'
            ELSE 'ERROR' END AS last_run_status,
       CASE WHEN c.voc_no LIKE 'C%' AND {_DUE} THEN TIMESTAMP '2026-07-10 00:00:00'
            ELSE c.last_run_date END AS last_run_date
FROM cases c LEFT JOIN latest l ON l.voc_master_id = c.id
"""
