"""Structured Streaming versions of the queue ingest, latest-note upkeep, settling and the
worker.

Every job reads its input with a declared schema, keeps a checkpoint, and writes each
micro-batch with ``foreachBatch``: logs into batch partitions, which a replayed batch replaces, and
current state into keyed tables, where it rewrites only the buckets it touches. Newest notes and
the messages already seen live in Spark's state store, partitioned by key, so a
restart resumes after the last committed batch and nothing is written twice. There is
no event-time watermark: late rows are kept, as the sync never drops work by age.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from caseflow.functions.messages import payload_problem, with_decoded
from caseflow.operators.delivery import outcome_label
from caseflow.operators.relational import keyed_update
from caseflow.plans.dispatch import STATE_COLUMNS, SYNC_COLUMNS
from caseflow.plans.worker import worker_pass
from caseflow.sources.store import KeyedTable, TableStore
from caseflow.sources.tables import SCHEMAS, CaseTables


def stream_source(spark: SparkSession, folder: str, schema: T.StructType,
                  file_glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of Parquet files in ``folder``, ``files_per_batch`` new files per micro-batch.

    With ``file_glob``, only entries of this name are read, be they single files or folders of
    part files.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # In braces the name is a pattern for the source, which then takes a single file too.
    return reader.parquet(f"{folder}/{{{file_glob}}}" if file_glob else folder)


def _run(stream: DataFrame, handle, checkpoint: str, output_mode: str = "append",
         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# --- queue ingest ---------------------------------------------------------------------------

DECODED_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("enqueued_at", T.TimestampNTZType()),
    T.StructField("case_id", T.StringType()), T.StructField("voc_no", T.StringType()),
    T.StructField("batch_id", T.LongType())])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("payload", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("batch_id", T.LongType())])


def ingest_work_items(items: DataFrame, store: TableStore, checkpoint: str,
                      **trigger) -> StreamingQuery:
    """Decode and validate queued messages; each message id is handled once.

    Messages naming a case by UUID go to ``decoded`` (case id lower-cased); the rest go
    to ``quarantine`` with 'invalid' or 'malformed'.
    """
    unique = items.dropDuplicates(["msg_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch is decoded once and cached, so the filters below read the cached
        # columns instead of parsing the payload again.
        batch = (with_decoded(batch).withColumn("_problem", payload_problem(F.col("_d")))
                 .withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist())
        good = batch.where(F.col("_problem").isNull()).select(
            "msg_id", "enqueued_at", F.col("_d.case_id").alias("case_id"),
            F.col("_d.voc_no").alias("voc_no"), "batch_id")
        bad = batch.where(F.col("_problem").isNotNull()).select(
            "msg_id", "payload", F.col("_problem").alias("reason"), "batch_id")
        store.replace_partitions("decoded", good, ["batch_id"])
        store.replace_partitions("quarantine", bad, ["batch_id"])
        batch.unpersist()

    return _run(unique, write, checkpoint, **trigger)


def decoded_work_items(store: TableStore) -> DataFrame:
    return store.read_or_empty("decoded", DECODED_SCHEMA).drop("batch_id")


# --- latest note per case -----------------------------------------------------------------

LATEST_NOTE_SCHEMA = T.StructType([
    T.StructField("voc_master_id", T.StringType()), T.StructField("note_id", T.StringType()),
    T.StructField("detail", T.StringType()), T.StructField("created_at", T.TimestampNTZType())])


def _latest_notes(store: TableStore) -> KeyedTable:
    return KeyedTable(store, "latest_notes", "voc_master_id", LATEST_NOTE_SCHEMA)


def maintain_latest_notes(notes: DataFrame, store: TableStore, checkpoint: str,
                          **trigger) -> StreamingQuery:
    """Keep the newest note per case as notes stream in (greatest time, then note id).

    A streaming max over (created_at, note id, detail) per case keeps one state row per
    case; each batch writes the cases whose newest note changed into the latest-note table. An
    older note arriving late loses to the kept one, so arrival order does not matter.
    """
    latest = (notes.select("voc_master_id",
                           F.struct("created_at", F.col("id").alias("note_id"), "detail")
                           .alias("_n"))
              .groupBy("voc_master_id").agg(F.max("_n").alias("latest")))

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("voc_master_id", "latest.*").persist()
        _latest_notes(store).replace(changed.select("voc_master_id"), changed)
        changed.unpersist()

    return _run(latest, write, checkpoint, output_mode="update", **trigger)


def latest_note_table(store: TableStore) -> DataFrame:
    """The newest note per case of all notes so far."""
    return _latest_notes(store).read()


# --- settling delivery results --------------------------------------------------------------

SETTLED_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("last_run_status", T.StringType()),
    T.StructField("last_run_date", T.TimestampNTZType()), T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("attempt_id", T.LongType())])

REJECTED_SCHEMA = T.StructType([*SCHEMAS["send_results"].fields, T.StructField("batch_id", T.LongType())])


def _settled(store: TableStore) -> KeyedTable:
    return KeyedTable(store, "settled_state", "id", SETTLED_SCHEMA)


def settle_results(results: DataFrame, cases: DataFrame, store: TableStore, checkpoint: str,
                   **trigger) -> StreamingQuery:
    """Apply delivery attempts to case sync state as they arrive.

    The settled state keeps the attempt that decided each case: the latest by start time, then
    attempt id. An attempt arriving late with an earlier start changes nothing, and neither does a
    batch that runs again. Every attempt without a known case goes to ``rejected_attempts``.
    """
    known = cases.select("id")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        attempts = batch.withColumn("id", F.col("voc_master_id")).where(F.col("id").isNotNull())
        settled = F.struct("started_at", "attempt_id", outcome_label().alias("last_run_status"),
                           F.coalesce("finished_at", "started_at").alias("last_run_date"))
        latest = attempts.groupBy("id").agg(F.max(settled).alias("latest")).join(known, on="id", how="left_semi").persist()
        before = _settled(store).rows_near(latest).join(latest, on="id", how="left_semi").select(
            "id", F.struct("started_at", "attempt_id", "last_run_status", "last_run_date").alias("latest"))
        newest = latest.unionByName(before).groupBy("id").agg(F.max("latest").alias("latest")).select("id", "latest.*")
        _settled(store).replace(latest.select("id"), newest)
        rejects = batch.join(known.withColumnRenamed("id", "voc_master_id"), on="voc_master_id", how="left_anti")
        store.replace_batch("rejected_attempts", rejects.select(*SCHEMAS["send_results"].names), batch_id)
        latest.unpersist()
        batch.unpersist()

    return _run(results, write, checkpoint, **trigger)


def settled_state(cases: DataFrame, store: TableStore) -> DataFrame:
    """Case sync state with the latest streamed attempt of each case applied."""
    changes = _settled(store).read().select(*STATE_COLUMNS)
    return keyed_update(cases.select(*STATE_COLUMNS), changes, "id", SYNC_COLUMNS)[0]


# --- the worker ---------------------------------------------------------------------------------

STATE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("last_run_status", T.StringType()),
    T.StructField("last_run_date", T.TimestampNTZType())])

RESULT_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("case_id", T.StringType()),
    T.StructField("triage", T.StringType()), T.StructField("outcome", T.StringType()),
    T.StructField("settled_at", T.TimestampNTZType()), T.StructField("stream", T.StringType()),
    T.StructField("batch_id", T.LongType())])


def _worker_state(store: TableStore) -> KeyedTable:
    return KeyedTable(store, "worker_state", "id", STATE_SCHEMA)


def current_sync_state(cases: DataFrame, store: TableStore, ids: DataFrame | None = None) -> DataFrame:
    """Case state with everything that workers on this store have settled.

    With ``ids`` (a column ``id``) only those cases are read, and of the settled ones only the
    buckets that these ids touch. So a micro-batch costs the same however many came before it.
    """
    settled = _worker_state(store).read() if ids is None else _worker_state(store).rows_near(ids)
    if ids is not None:
        cases = cases.join(ids, on="id", how="left_semi")
    return keyed_update(cases.select(*STATE_COLUMNS), settled, "id", SYNC_COLUMNS)[0]


def run_worker(items: DataFrame, tables: CaseTables, store: TableStore, checkpoint: str,
               now: datetime, receiver=None, **trigger) -> StreamingQuery:
    """Consume work items continuously: triage, send and settle each micro-batch.

    Each batch sees the case state left by the batches before it. A message id seen in an earlier
    batch is dropped by the stream's de-duplication state, so no item is triaged or sent twice. All
    that a batch stores carries the id of its stream, which its checkpoint keeps: a batch that runs
    again after a stop replaces its own rows and uses its own stored answers, and another stream
    can work on the same store after this one.
    """
    unique = items.dropDuplicates(["msg_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Decoded once and cached: later filters read the cached columns instead of
        # parsing the payload again.
        decoded = with_decoded(batch).persist()
        try:
            # A batch that resumes from stored answers must be read too: the stream commits its
            # de-duplication state only for batches that were read in full.
            decoded.count()
            named = (decoded.select(F.col("_d.case_id").alias("id"))
                     .where(F.col("id").isNotNull()).distinct())
            results, transitions = worker_pass(decoded, current_sync_state(tables.cases, store, named), tables, store, now,
                                               receiver, tag=f"{stream}_{batch_id}", resume=True)
            store.replace_partitions("worker_results", results.withColumns(
                {"stream": F.lit(stream), "batch_id": F.lit(batch_id).cast("bigint")}), ["stream", "batch_id"])
            _worker_state(store).replace(transitions.select("id"), transitions)
        finally:
            decoded.unpersist()

    return _run(unique, write, checkpoint, **trigger)


def worker_results(store: TableStore) -> DataFrame:
    return store.read_or_empty("worker_results", RESULT_SCHEMA).drop("stream", "batch_id")
