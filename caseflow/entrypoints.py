"""Runnable jobs: each function takes a session and the folder holding the case tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame.

Jobs that write (claims, outboxes, new tables, streaming state) put their output in a
fresh folder below the session's ``spark.checkpoint.dir`` and return what they stored.
Parameters take the defaults of the underlying plan functions; call those directly for
other values.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.render import soap_envelope as envelope
from caseflow.operators import delivery, jobs, quality
from caseflow.plans import dispatch, history, monitoring, queue, risk, service, summary, worker
from caseflow.session import checkpoint_root
from caseflow.sources import transport
from caseflow.sources.store import TableStore
from caseflow.sources.tables import SCHEMAS, CaseTables
from caseflow.streaming import jobs as streams

# Reference times of the sync jobs: the dispatcher's clock and the summary refresh point.
DEFAULT_NOW = datetime(2026, 7, 10, 0, 0, 0)
DEFAULT_SINCE = datetime(2026, 6, 1, 0, 0, 0)


def run_store(spark: SparkSession, job: str) -> TableStore:
    """A new output folder for one run of ``job`` below the shared checkpoint folder."""
    return TableStore(spark, f"{checkpoint_root(spark)}/caseflow/{job}/{uuid.uuid4().hex}")


def _tables(spark: SparkSession, folder: str) -> CaseTables:
    return CaseTables(spark, folder)


# --- scans, lookups and summaries -------------------------------------------------------

def case_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The whole case table with its declared column types, as stored."""
    return _tables(spark, folder).cases


def case_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship summary of every C case (duplicates kept), stored and read back."""
    store = run_store(spark, "case_summary")
    return summary.write_case_summary(_tables(spark, folder), store)


def changed_case_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored summary for C cases touched since 2026-06-01; return their rows."""
    store = run_store(spark, "changed_case_summary")
    return summary.refresh_case_summary(_tables(spark, folder), store, DEFAULT_SINCE)


def case_payload(spark: SparkSession, folder: str) -> DataFrame:
    """The payload fields of every case: lowest-id mapping and status rows, latest note."""
    return summary.case_payload(_tables(spark, folder))


def queued_case_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payload fields for exactly the cases that queued messages name."""
    return summary.queued_case_payloads(_tables(spark, folder))


def soap_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """The escaped SOAP envelope of every case."""
    return summary.soap_envelopes(_tables(spark, folder), escape=True)


def soap_envelope_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The SOAP envelope of every case with values inserted unescaped, byte for byte."""
    return summary.soap_envelopes(_tables(spark, folder), escape=False)


def unsafe_xml_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Cases whose payload values hold XML metacharacters, with the affected elements."""
    return summary.unsafe_xml_payloads(_tables(spark, folder))


def summary_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """C cases that the summary repeats, with their detail, mapping and status match counts."""
    return summary.summary_fanout(_tables(spark, folder))


def prefix_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Cases whose number matches the channel prefix 'C' (LIKE rules)."""
    return monitoring.prefix_cases(_tables(spark, folder))


def due_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Every case change detection picks: unsent, edited since sent, failed or in flight."""
    return monitoring.due_cases(_tables(spark, folder))


def backlog_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """C cases per stored sync status, with how many are due."""
    return monitoring.backlog_by_status(_tables(spark, folder))


def backlog_age(spark: SparkSession, folder: str) -> DataFrame:
    """Per due reason: due C cases and how long they have waited since their last edit."""
    return monitoring.backlog_age(_tables(spark, folder), DEFAULT_NOW)


def due_reason_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Why each due C case was picked."""
    return monitoring.due_reason_breakdown(_tables(spark, folder))


def blocked_head_of_line(spark: SparkSession, folder: str) -> DataFrame:
    """The next five-case batch: its ids, how many are retries, and what waits behind it."""
    return monitoring.blocked_head_of_line(_tables(spark, folder))


def unsent_note_changes(spark: SparkSession, folder: str) -> DataFrame:
    """C cases not due whose newest note came after their last send."""
    return monitoring.unsent_note_changes(_tables(spark, folder))


def claimed_without_message(spark: SparkSession, folder: str) -> DataFrame:
    """In-flight cases that no queued message names."""
    return monitoring.claimed_without_message(_tables(spark, folder))


def unmapped_cases(spark: SparkSession, folder: str) -> DataFrame:
    """C cases without a taxonomy match, with the reason."""
    return monitoring.unmapped_cases(_tables(spark, folder))


def status_map_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per case status: cases using it and status map rows translating it."""
    return monitoring.status_map_coverage(_tables(spark, folder))


def taxonomy_ambiguous_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Taxonomy key combinations carried by more than one mapping row."""
    return monitoring.taxonomy_ambiguous_keys(_tables(spark, folder))


def taxonomy_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each case with every taxonomy row matching its four keys."""
    return monitoring.taxonomy_lookup(_tables(spark, folder))


def status_code_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each case with every status map row translating its status."""
    return monitoring.status_code_lookup(_tables(spark, folder))


def taxonomy_path(spark: SparkSession, folder: str) -> DataFrame:
    """The description path of every taxonomy row."""
    return monitoring.taxonomy_paths(_tables(spark, folder))


def detail_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Detail rows per case."""
    return monitoring.detail_fanout(_tables(spark, folder))


def busiest_cases(spark: SparkSession, folder: str) -> DataFrame:
    """The ten case ids with the most tracking notes and their share."""
    return monitoring.busiest_cases(_tables(spark, folder))


def latest_note_per_case(spark: SparkSession, folder: str) -> DataFrame:
    """The newest note of every case id that has notes."""
    return monitoring.latest_note_per_case(_tables(spark, folder))


def latest_event_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """The newest event of every user in the event table."""
    return monitoring.latest_event_per_user(_tables(spark, folder))


def summary_refresh_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Which stored summary rows a refresh since 2026-06-01 would replace, per case and with the cause."""
    return summary.refresh_plan(_tables(spark, folder), DEFAULT_SINCE)


def case_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """How long each case stayed in each work status, from its tracking notes."""
    return history.status_spells(_tables(spark, folder).tracking_notes)


# --- queue ------------------------------------------------------------------------------

def work_item_encode(spark: SparkSession, folder: str) -> DataFrame:
    """The queue payload of every case."""
    return queue.work_item_encode(_tables(spark, folder))


def work_item_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every queued message decoded into case id and number."""
    return queue.work_item_decode(_tables(spark, folder))


def duplicate_work_items(spark: SparkSession, folder: str) -> DataFrame:
    """Cases queued under several message ids, redelivered copies counted apart."""
    return queue.duplicate_work_items(_tables(spark, folder))


def work_item_number_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose case number differs from the named case's number."""
    return queue.work_item_number_mismatch(_tables(spark, folder))


def approx_queued_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: messages naming a case, and an estimate of the distinct cases."""
    return queue.approx_queued_cases(_tables(spark, folder))


def case_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The current case row for the id of every queued message."""
    return queue.case_lookup(_tables(spark, folder))


def work_item_triage(spark: SparkSession, folder: str) -> DataFrame:
    """The pre-flight label of every queued message against the stored case state."""
    return queue.work_item_triage(_tables(spark, folder))


# --- delivery answers ---------------------------------------------------------------------

def delivery_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Success or failure of every delivery attempt from its status code."""
    return delivery.delivery_outcome(_tables(spark, folder).send_results)


def delivery_attempts_per_case(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery history per case: attempts, successes, failures, last answer."""
    return delivery.delivery_attempts_per_case(_tables(spark, folder).send_results)


def daily_delivery_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: attempts, successes, failures, missing answers, mean duration."""
    return delivery.daily_delivery_stats(_tables(spark, folder).send_results)


def failure_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Each failing (status code, error) pair with attempts, cases and time span."""
    return delivery.failure_catalog(_tables(spark, folder).send_results)


def failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Cases whose latest attempts keep failing, with the streak length."""
    return delivery.failure_streaks(_tables(spark, folder).send_results)


def delivery_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate daily median and 95th percentile of queue-to-answer time."""
    t = _tables(spark, folder)
    return delivery.delivery_latency_quantiles(t.work_items, t.send_results)


def receiver_error_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly failure rate of the receiver per error family."""
    return delivery.receiver_error_trend(_tables(spark, folder).send_results)


def keyed_update_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-attempt outcome keys that name no case."""
    t = _tables(spark, folder)
    return delivery.keyed_update_rejects(t.cases, t.send_results)


# --- integrity audits ---------------------------------------------------------------------

def unique_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Values of primary and unique keys stored in more than one row."""
    t = _tables(spark, folder)
    return quality.unique_key_audit([
        ("cases", "id", t.cases), ("cases", "voc_no", t.cases),
        ("case_details", "id", t.case_details), ("tracking_notes", "id", t.tracking_notes),
        ("taxonomy_map", "id", t.taxonomy_map), ("status_map", "id", t.status_map),
        ("jobs", "id", t.jobs)])


def _audit_tables(t: CaseTables) -> dict[str, DataFrame]:
    return {"cases": t.cases, "case_details": t.case_details,
            "tracking_notes": t.tracking_notes, "send_results": t.send_results,
            "work_items": t.work_items}


def column_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing each declared column rule of the case tables."""
    return quality.column_rule_audit(_audit_tables(_tables(spark, folder)))


def row_rule_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every case row with the names of the rules it breaks."""
    return quality.row_rule_flags(_tables(spark, folder).cases)


def orphan_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan rows and keys for every reference between the case tables."""
    return quality.orphan_audit(_audit_tables(_tables(spark, folder)), quality.CASE_LINKS)


def uuid_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per UUID key column: canonical, case-folded and malformed values."""
    t = _tables(spark, folder)
    return quality.uuid_key_check([
        ("cases", "id", t.cases), ("cases", "main_voc_master_id", t.cases),
        ("case_details", "voc_master_id", t.case_details),
        ("tracking_notes", "voc_master_id", t.tracking_notes),
        ("send_results", "voc_master_id", t.send_results)])


def cascade_delete_details(spark: SparkSession, folder: str) -> DataFrame:
    """Cascade the delete of soft-deleted cases to their detail rows; store the survivors."""
    t = _tables(spark, folder)
    survivors = quality.cascade_delete(t.case_details, "voc_master_id",
                                       quality.deleted_parent_ids(t.cases))
    stored = run_store(spark, "cascade_delete_details").write("case_details", survivors)
    return stored.select("id", "voc_master_id", "created_at")


def restrict_delete_report(spark: SparkSession, folder: str) -> DataFrame:
    """Soft-deleted cases whose delete tracking notes would block."""
    t = _tables(spark, folder)
    deleted = t.cases.where(F.col("is_deleted") == F.lit(True)).select("id", "voc_no")
    blocked = quality.restrict_delete_blocked(deleted, t.tracking_notes, "voc_master_id")
    return blocked.select("id", "voc_no", F.col("refs").alias("notes"))


def set_null_main_case(spark: SparkSession, folder: str) -> DataFrame:
    """Delete soft-deleted cases, clear references to them, store the remaining cases."""
    t = _tables(spark, folder)
    remaining = t.cases.where(~F.coalesce(F.col("is_deleted"), F.lit(False)))
    cleared = quality.set_null_on_delete(remaining, "main_voc_master_id",
                                         quality.deleted_parent_ids(t.cases))
    stored = run_store(spark, "set_null_main_case").write("cases", cleared)
    return stored.select("id", "main_voc_master_id")


# --- job API ------------------------------------------------------------------------------

def job_list(spark: SparkSession, folder: str) -> DataFrame:
    """All jobs with their state."""
    return jobs.job_list(_tables(spark, folder).jobs)


def job_id_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Every start request's id text read as an integer key, with a validity flag."""
    return jobs.job_id_cast(_tables(spark, folder).job_starts)


def job_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The job row for every start request's id."""
    t = _tables(spark, folder)
    return jobs.job_lookup(t.job_starts, t.jobs)


def job_create(spark: SparkSession, folder: str) -> DataFrame:
    """Append one new job per stored job name (in id order) and store the grown table."""
    t = _tables(spark, folder)
    requests = t.jobs.select(F.col("id").alias("seq"), "name")
    new_rows = jobs.job_create(t.jobs, requests, DEFAULT_NOW)
    store = run_store(spark, "job_create")
    stored = store.write("new_jobs", new_rows)
    grown = t.jobs.unionByName(stored.withColumn("updated_at", F.col("created_at")))
    store.write("jobs", grown)
    return stored


def job_start(spark: SparkSession, folder: str) -> DataFrame:
    """Start every service request; queue messages and store the new job statuses."""
    t = _tables(spark, folder)
    store = run_store(spark, "job_start")
    starts = store.write("start_results", jobs.job_start(t.job_starts, t.jobs))
    store.write("job_queue", starts.where(F.col("message").isNotNull()).select("message"))
    store.write("jobs", jobs.job_status_after_start(t.jobs, starts, jobs.IN_PROGRESS))
    return starts


def job_route_start(spark: SparkSession, folder: str) -> DataFrame:
    """Route-style starts: queue the ids and mark the queued jobs as run."""
    t = _tables(spark, folder)
    store = run_store(spark, "job_route_start")
    starts = store.write("start_results", jobs.job_route_start(t.job_starts, t.jobs))
    store.write("job_queue", starts.where(F.col("message").isNotNull()).select("message"))
    queued = starts.where(F.col("result") == "queued").select(
        F.col("job_id").alias("id")).distinct().withColumn("_q", F.lit(True))
    marked = t.jobs.join(queued, on="id", how="left").withColumn(
        "is_run", F.when(F.col("_q"), F.lit(True)).otherwise(F.col("is_run"))).drop("_q")
    store.write("jobs", marked)
    return starts


def job_dispatch_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Pick the next pending job when none runs; queue it and mark it running."""
    t = _tables(spark, folder)
    store = run_store(spark, "job_dispatch_gate")
    chosen = store.write("chosen", jobs.job_dispatch_gate(t.jobs))
    store.write("job_queue", chosen.select(
        F.to_json(F.struct(F.col("id").alias("jobId"), "name")).alias("message")))
    picked = chosen.select("id").withColumn("_p", F.lit(True))
    store.write("jobs", t.jobs.join(picked, on="id", how="left").withColumn(
        "status", F.when(F.col("_p"), F.lit(jobs.RUNNING)).otherwise(F.col("status")))
        .drop("_p"))
    return chosen


# --- dispatcher, sync state and worker ----------------------------------------------------

def dispatch_tick(spark: SparkSession, folder: str) -> DataFrame:
    """The five oldest due C cases: claimed, then queued."""
    store = run_store(spark, "dispatch_tick")
    return dispatch.dispatch(_tables(spark, folder), store, DEFAULT_NOW, limit=5)


def dispatch_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Every due C case in oldest-first order: claimed, then queued, in one pass."""
    store = run_store(spark, "dispatch_backlog")
    return dispatch.dispatch(_tables(spark, folder), store, DEFAULT_NOW, limit=None)


def outbox_append(spark: SparkSession, folder: str) -> DataFrame:
    """Queue every due C case as batch 1 of the outbox (no de-duplication)."""
    t = _tables(spark, folder)
    picked = dispatch.due_selection(t.cases).select("id", "voc_no")
    return dispatch.outbox_append(picked, run_store(spark, "outbox_append"), batch_id=1)


def claim_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Claim every due C case at the default clock; store and return all sync states."""
    return dispatch.claim_cases(_tables(spark, folder), run_store(spark, "claim_cases"),
                                DEFAULT_NOW)


def release_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Reset every in-flight case so that it is due again; store and return all states."""
    return dispatch.release_claims(_tables(spark, folder), run_store(spark, "release_claims"))


def rescue_stuck(spark: SparkSession, folder: str) -> DataFrame:
    """Re-queue cases in flight for over 15 minutes and restart their clock."""
    return dispatch.rescue_stuck(_tables(spark, folder), run_store(spark, "rescue_stuck"),
                                 DEFAULT_NOW)


def settle_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Write each case's latest delivery outcome onto its sync state."""
    return dispatch.settle_outcomes(_tables(spark, folder), run_store(spark, "settle_outcomes"))


def sync_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """One pass over the whole backlog through the recorded-answer stand-in receiver."""
    return dispatch.sync_cycle(_tables(spark, folder), run_store(spark, "sync_cycle"),
                               DEFAULT_NOW)


def sync_state_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Each case's sync state rebuilt from the history of claims and answers."""
    return dispatch.replay_sync_state(_tables(spark, folder))


def drain_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat the five-case dispatch each minute against the recorded answers."""
    return dispatch.drain_backlog(_tables(spark, folder), DEFAULT_NOW)


def worker_run(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every queued message through the worker with the recorded answers."""
    return worker.worker_run(_tables(spark, folder), run_store(spark, "worker_run"), DEFAULT_NOW)


def sync_service_round(spark: SparkSession, folder: str) -> DataFrame:
    """Rescue stuck cases, dispatch all due ones, and let the worker take every stored item."""
    return service.service_round(_tables(spark, folder), run_store(spark, "sync_service_round"), DEFAULT_NOW)


def monthly_sync_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The sync replayed in monthly passes from February 2025 to July 2026, every send of every pass."""
    return service.monthly_replay(_tables(spark, folder), run_store(spark, "monthly_sync_replay"),
                                  service.month_starts(datetime(2025, 2, 1), datetime(2026, 7, 1)))


def partner_resync(spark: SparkSession, folder: str) -> DataFrame:
    """What the partner holds of every C case; outdated copies that no sync would renew are queued again."""
    return service.partner_resync(_tables(spark, folder), run_store(spark, "partner_resync"), DEFAULT_NOW)


# --- streaming ------------------------------------------------------------------------------

def _stream(spark: SparkSession, folder: str, table: str):
    return streams.stream_source(spark, folder, SCHEMAS[table], file_glob=f"{table}.parquet")


def work_item_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the queue through decoding and validation; return the decoded messages."""
    store = run_store(spark, "work_item_stream_ingest")
    query = streams.ingest_work_items(_stream(spark, folder, "work_items"), store,
                                      store.path("_checkpoint"))
    query.awaitTermination()
    return streams.decoded_work_items(store)


def latest_note_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream tracking notes into the latest-note table; return the table."""
    store = run_store(spark, "latest_note_stream")
    query = streams.maintain_latest_notes(_stream(spark, folder, "tracking_notes"), store,
                                          store.path("_checkpoint"))
    query.awaitTermination()
    return streams.latest_note_table(store)


def settle_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream delivery attempts onto the case sync state; return the state of all cases."""
    t = _tables(spark, folder)
    store = run_store(spark, "settle_stream")
    query = streams.settle_results(_stream(spark, folder, "send_results"), t.cases, store,
                                   store.path("_checkpoint"))
    query.awaitTermination()
    return streams.settled_state(t.cases, store)


def sync_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the worker over the queue as a stream; return one outcome row per message."""
    t = _tables(spark, folder)
    store = run_store(spark, "sync_stream")
    query = streams.run_worker(_stream(spark, folder, "work_items"), t, store,
                               store.path("_checkpoint"), DEFAULT_NOW)
    query.awaitTermination()
    return streams.worker_results(store)


# --- delivery and learning ------------------------------------------------------------------

def soap_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Render and deliver the envelope of every case through the stand-in receiver.

    The stand-in answers each case with its latest recorded receiver status (200 when
    there is none). Answers are stored once and returned: id, http_status, error,
    finished_at.
    """
    t = _tables(spark, folder)
    store = run_store(spark, "soap_delivery")
    run = store.root.rsplit("/", 1)[-1]
    requests = (summary.case_payload_rows(t.cases, t).select("id", envelope(escape=True).alias("envelope"),
                                F.concat_ws(":", F.lit(run), "id").alias("idempotency_key"))
                .join(dispatch.recorded_answers(t.send_results, "id"), on="id", how="left"))
    answers = transport.deliver(requests, transport.RecordedReceiver(default_status=200), ["id"],
                                partitions=spark.sparkContext.defaultParallelism)
    return store.write("answers", answers)


def endpoint_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Send every claimed case to a stand-in receiver without waiting; return the delivery log."""
    log = service.deliver_claimed(_tables(spark, folder), run_store(spark, "endpoint_delivery"),
                                  transport.RecordedReceiver(default_status=200), DEFAULT_NOW, least_seconds=0,
                                  partitions=spark.sparkContext.defaultParallelism)
    return log.select(*service.ENDPOINT_DELIVERY_COLUMNS)


def send_claimed(spark: SparkSession, folder: str, store_folder: str, address: str, timeout_s: float = 30.0,
                 least_seconds: float = service.LEAST_SECONDS_PER_CASE, partitions: int = 1) -> DataFrame:
    """Send every claimed case to the receiver at ``address`` and settle it in the store; return the log.

    At most one case is sent every ``least_seconds``, by however many ``partitions``.
    """
    receiver = transport.HttpReceiver(address, timeout_s)
    return service.deliver_claimed(_tables(spark, folder), TableStore(spark, store_folder), receiver,
                                   datetime.now(timezone.utc).replace(tzinfo=None), least_seconds, partitions)


def attempt_payload_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Size and hash of the envelope that each delivery attempt carried, with the note known then."""
    return history.attempt_payloads(_tables(spark, folder))


def delivery_failure_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Train the failure-risk model on attempts before 2026 and score the later ones; the
    model is kept in the run's folder for later scoring."""
    store = run_store(spark, "delivery_failure_risk")
    return risk.delivery_failure_risk(_tables(spark, folder), store)
