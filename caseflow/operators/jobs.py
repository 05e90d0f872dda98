"""The generic job table and its start requests, as set-based jobs.

A job API would handle one request at a time: list jobs, create one, look one up by the
id in a URL path, start it (guarded by its current status) and queue a message. Here each
of these runs over a whole table of requests.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.numbers import js_number_key
from caseflow.functions.predicates import IN_PROGRESS
from caseflow.operators.relational import NOW, NextId, insert_with_defaults

PENDING = "PENDING"
RUNNING = "RUNNING"


def job_list(jobs: DataFrame) -> DataFrame:
    """All jobs with their state, as stored."""
    return jobs.select("id", "name", "status", "is_run", "created_at")


def job_id_cast(job_starts: DataFrame) -> DataFrame:
    """The request's raw id text read as a bigint key, with a validity flag."""
    key = js_number_key("job_id")
    return job_starts.select("request_id", key.alias("job_id"), key.isNotNull().alias("valid"))


def job_lookup(job_starts: DataFrame, jobs: DataFrame) -> DataFrame:
    """The job row for every request's id (null when the id is unusable or unknown)."""
    requests = job_starts.select("request_id", js_number_key("job_id").alias("job_id"))
    found = jobs.select(F.col("id").alias("job_id"), "name", "status", F.lit(True).alias("_f"))
    joined = requests.join(found, on="job_id", how="left")
    return joined.select("request_id", "job_id",
                         F.coalesce(F.col("_f"), F.lit(False)).alias("found"),
                         "name", "status")


def job_create(jobs: DataFrame, requests: DataFrame, now: datetime,
               status: str = IN_PROGRESS) -> DataFrame:
    """New job rows for ``requests`` (columns ``name`` and an ordering column ``seq``).

    Ids continue after the largest existing id in request order; a null name stays
    null; status and creation time take the given defaults; ``is_run`` is left null for
    the table default.
    """
    table = jobs.select("id", "name", "status", "is_run", "created_at")
    defaults = {"id": NextId(["seq"]), "status": status, "created_at": NOW}
    return insert_with_defaults(table, requests.select("seq", "name"), defaults, now)


def _start_message(job_id: str = "job_id", name: str = "name"):
    body = F.struct(F.col(job_id).alias("jobId"), F.col(name).alias("name"))
    return F.to_json(body, {"ignoreNullFields": "false"})


def job_start(job_starts: DataFrame, jobs: DataFrame, from_status: str = IN_PROGRESS,
              to_status: str = IN_PROGRESS) -> DataFrame:
    """Guarded start of every 'service' request, in order of arrival.

    A job is started when its current status is exactly ``from_status``; it then moves
    to ``to_status``, which later requests see. So per job only the first request can
    change anything: later requests see ``to_status`` when the first one started the
    job, and the stored status otherwise. That makes the sequence a per-job minimum
    instead of a sequential replay.
    """
    requests = (job_starts.where(F.col("via") == "service")
                .select("request_id", "requested_at", js_number_key("job_id").alias("job_id")))
    job_rows = jobs.select(F.col("id").alias("job_id"), "name", "status",
                           F.lit(True).alias("_found"))
    joined = requests.join(job_rows, on="job_id", how="left")
    first = (requests.where(F.col("job_id").isNotNull()).groupBy("job_id")
             .agg(F.min(F.struct("requested_at", "request_id"))["request_id"].alias("_first")))
    joined = joined.join(first, on="job_id", how="left")
    first_starts = F.coalesce(F.col("status") == F.lit(from_status), F.lit(False))
    seen_status = (F.when(F.col("request_id") == F.col("_first"), F.col("status"))
                   .when(first_starts, F.lit(to_status))
                   .otherwise(F.col("status")))
    startable = F.coalesce(seen_status == F.lit(from_status), F.lit(False))
    result = (F.when(F.col("job_id").isNull(), F.lit("invalid id"))
              .when(F.col("_found").isNull(), F.lit("Job not found"))
              .when(~startable, F.lit("Job already started or completed"))
              .otherwise(F.lit("Job started")))
    return joined.select(
        "request_id", "job_id", result.alias("result"),
        F.when(result == "Job started", _start_message()).alias("message"))


def job_status_after_start(jobs: DataFrame, starts: DataFrame, to_status: str) -> DataFrame:
    """The job table after ``job_start``: started jobs take ``to_status``."""
    started = starts.where(F.col("result") == "Job started").select(
        F.col("job_id").alias("id")).distinct().withColumn("_started", F.lit(True))
    joined = jobs.join(started, on="id", how="left")
    return joined.withColumn(
        "status", F.when(F.col("_started"), F.lit(to_status)).otherwise(F.col("status"))
    ).drop("_started")


def job_route_start(job_starts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Route-style start: no status guard, every request for a known job queues again."""
    requests = (job_starts.where(F.col("via") == "route")
                .select("request_id", js_number_key("job_id").alias("job_id")))
    known = jobs.select(F.col("id").alias("job_id"), F.lit(True).alias("_found"))
    joined = requests.join(known, on="job_id", how="left")
    result = (F.when(F.col("job_id").isNull(), F.lit("invalid id"))
              .when(F.col("_found").isNull(), F.lit("not found"))
              .otherwise(F.lit("queued")))
    message = F.to_json(F.struct(F.col("job_id").alias("id")))
    return joined.select("request_id", "job_id", result.alias("result"),
                         F.when(result == "queued", message).alias("message"))


def job_dispatch_gate(jobs: DataFrame, pending: str = PENDING,
                      running: str = RUNNING) -> DataFrame:
    """One-at-a-time dispatch: the oldest pending job, unless a job is running."""
    first = F.min(F.when(F.col("status") == pending, F.struct("created_at", "id", "name")))
    state = jobs.agg(F.count_if(F.col("status") == running).alias("_running"),
                     first.alias("_first"))
    return (state.where((F.col("_running") == 0) & F.col("_first").isNotNull())
            .select("_first.id", "_first.name"))


# DuckDB statements of the job reports, used by the tests.
JOB_LIST_SQL = "SELECT id, name, status, is_run, created_at FROM jobs"

JOB_DISPATCH_GATE_SQL = """
SELECT id, name FROM jobs
WHERE status = 'PENDING' AND NOT EXISTS (SELECT 1 FROM jobs WHERE status = 'RUNNING')
ORDER BY created_at, id LIMIT 1
"""
