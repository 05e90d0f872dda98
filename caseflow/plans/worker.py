"""The worker: triage queued work items, send ready cases and settle their sync state.

A worker takes items in order (``enqueued_at``, then ``msg_id``). An item is ready when
its case is currently in flight; sending settles the case ('COMPLETE', 'ERROR', or
released back to null when the send was cut off), so every later item of that case finds
it no longer in flight. Hence, per case, only the first valid item can be ready, and only
if the case was in flight when the run started. That turns the sequential replay into a
per-case minimum (a partial aggregate, safe for a case queued very many times) plus a
join on the unique message id.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.messages import payload_problem
from caseflow.functions.predicates import COMPLETE, ERROR, ntz, success_code
from caseflow.functions.render import soap_envelope
from caseflow.operators.relational import keyed_update
from caseflow.plans.dispatch import STATE_COLUMNS, SYNC_COLUMNS, current_cases
from caseflow.plans.queue import decoded_messages, triage_label
from caseflow.plans.summary import selected_payloads
from caseflow.sources import transport as tx
from caseflow.sources.store import TableStore
from caseflow.sources.tables import CaseTables

RELEASED = "RELEASED"

RESULT_COLUMNS = ("msg_id", "case_id", "triage", "outcome", "settled_at")


def triage_items(items: DataFrame, state: DataFrame,
                 order: Sequence[str] = ("enqueued_at", "msg_id")) -> DataFrame:
    """Label each distinct message against ``state`` (id, last_run_status, ...).

    ``items`` has one row per message with ``msg_id``, ``enqueued_at`` and ``payload``, and is
    taken in ``order``. Adds ``case_id`` and ``triage``.
    """
    decoded = items.select(*dict.fromkeys(["msg_id", "enqueued_at", *order]), "_d.case_id",
                           payload_problem(F.col("_d")).alias("_problem"))
    cases = state.select(F.col("id").alias("case_id"), "last_run_status",
                         F.lit(True).alias("_found"))
    joined = decoded.join(cases, on="case_id", how="left")
    valid = F.col("_problem").isNull() & F.col("_found").isNotNull()
    firsts = (joined.where(valid).groupBy("case_id")
              .agg(F.min_by("msg_id", F.struct(*order)).alias("msg_id"))
              .select("msg_id", F.lit(True).alias("_first")))
    labelled = joined.join(firsts, on="msg_id", how="left")
    status_seen = F.when(F.col("_first"), F.col("last_run_status"))
    return labelled.select(
        "msg_id", "case_id", "enqueued_at",
        triage_label(F.col("_problem"), F.col("_found"), status_seen).alias("triage"))


def recorded_message_answers(send_results: DataFrame) -> DataFrame:
    """The recorded answer of each message: its attempt with the highest attempt id."""
    answer = F.max_by(F.struct("http_status", "error", "finished_at"), "attempt_id")
    return (send_results.where(F.col("msg_id").isNotNull()).groupBy("msg_id")
            .agg(answer.alias("_a"))
            .select("msg_id", F.col("_a.http_status").alias(tx.RECORDED_STATUS),
                    F.col("_a.error").alias(tx.RECORDED_ERROR),
                    F.col("_a.finished_at").alias(tx.RECORDED_FINISHED),
                    F.lit(True).alias(tx.RECORDED_PRESENT)))


def settle_ready(answers: DataFrame, now: datetime) -> DataFrame:
    """Outcome and settle time of each sent item from the receiver's answer.

    No finish time on an answered send means the worker stopped mid-send: the case is
    released. Without any answer the send failed, settled ``now``.
    """
    answered = F.col("_answered")
    outcome = (F.when(answered & F.col("finished_at").isNull(), F.lit(RELEASED))
               .when(success_code("http_status"), F.lit(COMPLETE))
               .otherwise(F.lit(ERROR)))
    settled_at = F.when(answered, F.col("finished_at")).otherwise(ntz(now))
    return answers.select("msg_id", "case_id", outcome.alias("outcome"),
                          settled_at.alias("settled_at"))


def worker_pass(items: DataFrame, state: DataFrame, tables: CaseTables, store: TableStore,
                now: datetime, receiver=None, answers: DataFrame | None = None,
                tag: str = "run", resume: bool = False,
                order: Sequence[str] = ("enqueued_at", "msg_id")) -> tuple[DataFrame, DataFrame]:
    """Run the worker over ``items`` against ``state``.

    Returns (results, transitions): one result row per message, and the new sync state
    of each settled case. The triage is stored under ``triage_<tag>`` and the answers
    under ``answers_<tag>``, so the envelope of every ready case is rendered and
    delivered once and everything after the send is derived from stored rows. With
    ``resume``, answers that an interrupted pass of this tag stored are used, not sent again.
    """
    if resume and store.exists(f"answers_{tag}"):
        return worker_outcomes(store.read(f"triage_{tag}"), store.read(f"answers_{tag}"), now)
    labelled = store.write(f"triage_{tag}", triage_items(items, state, order))
    ready = labelled.where(F.col("triage") == "ready").select("msg_id", "case_id")
    payloads = selected_payloads(ready.select(F.col("case_id").alias("id")), tables).withColumnRenamed("id", "case_id")
    requests = ready.join(payloads, on="case_id").select(
        "msg_id", "case_id", soap_envelope(escape=True).alias("envelope"),
        F.col("msg_id").cast("string").alias("idempotency_key"))
    if receiver is None:
        receiver = tx.RecordedReceiver(default_status=None)
        recorded = answers if answers is not None else recorded_message_answers(
            tables.send_results.join(ready.select("msg_id"), on="msg_id", how="left_semi"))
        requests = requests.join(recorded, on="msg_id", how="left")
        present = F.coalesce(F.col(tx.RECORDED_PRESENT), F.lit(False))
    else:
        present = F.lit(True)
    requests = requests.withColumn("_answered", present)
    sent = tx.deliver(requests, receiver, ["msg_id", "case_id", "_answered"])
    return worker_outcomes(labelled, store.write(f"answers_{tag}", sent), now)


def worker_outcomes(labelled: DataFrame, answers: DataFrame, now: datetime) -> tuple[DataFrame, DataFrame]:
    """Result per message and new sync state per settled case, from stored triage and answers."""
    settled = settle_ready(answers, now)
    results = labelled.join(settled.drop("case_id"), on="msg_id", how="left").select(
        *RESULT_COLUMNS)
    transitions = settled.select(
        F.col("case_id").alias("id"),
        F.when(F.col("outcome") == RELEASED, F.lit(None)).otherwise(F.col("outcome"))
        .cast("string").alias("last_run_status"),
        F.when(F.col("outcome") == RELEASED, F.lit(None)).otherwise(F.col("settled_at"))
        .cast("timestamp_ntz").alias("last_run_date"))
    return results, transitions


def worker_run(tables: CaseTables, store: TableStore, now: datetime, receiver=None,
               items: DataFrame | None = None) -> DataFrame:
    """Replay the worker over every queued message against the stored case state.

    ``items`` are the messages, for example the ``queued_items`` of a dispatcher on the same
    store; by default the table of work items.

    Writes the outcome rows and the new sync state of all cases; returns the outcome
    of every distinct message as stored.
    """
    items = decoded_messages(tables.work_items if items is None else items)
    state = current_cases(tables, store).select(*STATE_COLUMNS)
    results, transitions = worker_pass(items, state, tables, store, now, receiver)
    stored = store.write("worker_results", results)
    new_state, _ = keyed_update(state, transitions, "id", SYNC_COLUMNS)
    store.write("sync_state", new_state)
    return stored
