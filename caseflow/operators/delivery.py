"""Delivery outcomes and statistics over the receiver's answers (one row per attempt).

Repeated attempt rows are copies, so every report first keeps one row per attempt id.
Per-case reports aggregate map-side before any shuffle: a case that is retried very
often is reduced inside each task instead of landing whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.predicates import COMPLETE, ERROR, success_code


def distinct_attempts(send_results: DataFrame) -> DataFrame:
    return send_results.dropDuplicates(["attempt_id"])


def outcome_label(http_status: str | Column = "http_status") -> Column:
    """'COMPLETE' for a 2xx answer, else 'ERROR' (no answer included)."""
    return F.when(success_code(http_status), F.lit(COMPLETE)).otherwise(F.lit(ERROR))


def failure_message(http_status: str | Column = "http_status",
                    error: str | Column = "error") -> Column:
    """Why an attempt failed: the status code, else the transport error, else none."""
    code = F.col(http_status) if isinstance(http_status, str) else http_status
    err = F.col(error) if isinstance(error, str) else error
    return F.coalesce(
        F.concat(F.lit("SOAP request failed with status "), code.cast("string")),
        err, F.lit("no response"))


def delivery_outcome(send_results: DataFrame) -> DataFrame:
    """Success or failure of every attempt from its status code; the body is ignored."""
    attempts = distinct_attempts(send_results)
    ok = success_code("http_status")
    return attempts.select(
        "attempt_id", "msg_id", outcome_label().alias("outcome"),
        F.when(ok, F.lit(None).cast("string")).otherwise(failure_message()).alias("message"))


def latest_attempt_per_case(send_results: DataFrame) -> DataFrame:
    """The attempt with the latest start per non-null case id, ties by highest attempt id.

    ``max_by`` over (started_at, attempt_id) is a partial aggregate, so each task
    forwards one row per case.
    """
    attempts = send_results.where(F.col("voc_master_id").isNotNull())
    key = F.struct("started_at", "attempt_id")
    latest = F.max_by(F.struct("attempt_id", "started_at", "finished_at", "http_status", "error"),
                      key)
    return (attempts.groupBy("voc_master_id").agg(latest.alias("_a"))
            .select("voc_master_id", "_a.*"))


def delivery_attempts_per_case(send_results: DataFrame) -> DataFrame:
    """Attempts, successes, failures, first and last start and last answer per case."""
    attempts = distinct_attempts(send_results).where(F.col("voc_master_id").isNotNull())
    ok = success_code("http_status")
    return attempts.groupBy("voc_master_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(ok).alias("completes"),
        F.count_if(~ok).alias("errors"),
        F.min("started_at").alias("first_started"),
        F.max("started_at").alias("last_started"),
        F.max_by("http_status", F.struct("started_at", "attempt_id")).alias("last_status"))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in whole microseconds (zone-less timestamps)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.unix_micros(e.cast("timestamp")) - F.unix_micros(s.cast("timestamp"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds, as a double (zone-less timestamps)."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def daily_delivery_stats(send_results: DataFrame) -> DataFrame:
    """Per day of start: attempts, successes, failures, missing answers, mean duration."""
    attempts = distinct_attempts(send_results)
    ok = success_code("http_status")
    # Averaging whole microseconds keeps the sum exact; seconds come from one division.
    duration = micros_between("started_at", "finished_at")
    return attempts.groupBy(F.to_date("started_at").alias("send_date")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(ok).alias("completes"),
        F.count_if(~ok).alias("errors"),
        F.count_if(F.col("http_status").isNull()).alias("no_answer"),
        (F.avg(duration) / F.lit(1_000_000.0)).alias("mean_seconds"))


def failure_catalog(send_results: DataFrame) -> DataFrame:
    """Each distinct failing (status code, error text) with attempts, cases and time span."""
    failed = distinct_attempts(send_results).where(~success_code("http_status"))
    return failed.groupBy("http_status", "error").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("voc_master_id").alias("cases"),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"))


def failure_streaks(send_results: DataFrame) -> DataFrame:
    """Cases whose latest attempts keep failing, with the length of the current streak.

    Two aggregates, no per-case sort: the last success per case, then a count of the
    attempts ordered after it. The join back is on the case id; adaptive execution
    splits a hot case's partition.
    """
    attempts = distinct_attempts(send_results).where(F.col("voc_master_id").isNotNull()) \
        .select("voc_master_id", "attempt_id", "started_at", "http_status")
    ok = success_code("http_status")
    order_key = F.struct("started_at", "attempt_id")
    per_case = attempts.groupBy("voc_master_id").agg(
        F.max(F.when(ok, order_key)).alias("_last_ok"),
        F.max(order_key).alias("_last"))
    joined = attempts.join(per_case, on="voc_master_id")
    after = F.col("_last_ok").isNull() | (order_key > F.col("_last_ok"))
    streaks = joined.groupBy("voc_master_id").agg(
        F.count_if(after).alias("streak"),
        F.first("_last_ok").alias("_last_ok"),
        F.first("_last").alias("_last"))
    return streaks.where(F.col("streak") >= 1).select(
        "voc_master_id", "streak",
        F.col("_last_ok").isNotNull().alias("ever_succeeded"),
        F.col("_last_ok.started_at").alias("last_success_at"),
        F.col("_last.started_at").alias("last_failure_at"))


def delivery_latency_quantiles(work_items: DataFrame, send_results: DataFrame,
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate daily median and 95th percentile of queue-to-first-answer time.

    The latency of a message runs from its queueing to the end of its lowest attempt.
    ``percentile_approx`` returns observed values whose rank is within 1/accuracy of
    the exact rank.
    """
    first = send_results.groupBy("msg_id").agg(
        F.min_by("finished_at", "attempt_id").alias("finished_at"))
    messages = work_items.dropDuplicates(["msg_id"]).select("msg_id", "enqueued_at")
    timed = (messages.join(first, on="msg_id").where(F.col("finished_at").isNotNull())
             .select(F.to_date("enqueued_at").alias("queue_date"),
                     seconds_between("enqueued_at", "finished_at").alias("latency")))
    quantiles = F.percentile_approx("latency", [0.5, 0.95], accuracy)
    return (timed.groupBy("queue_date")
            .agg(F.count(F.lit(1)).alias("messages"), quantiles.alias("_q"))
            .select("queue_date", "messages", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95")))


def keyed_update_rejects(cases: DataFrame, send_results: DataFrame) -> DataFrame:
    """Latest attempt per case key whose key names no case (exact text)."""
    latest = latest_attempt_per_case(send_results)
    rejected = latest.join(cases.select(F.col("id").alias("voc_master_id")),
                           on="voc_master_id", how="left_anti")
    return rejected.select("voc_master_id", "attempt_id", "http_status")


def error_family(http_status: str = "http_status", error: str = "error") -> Column:
    """Coarse family of a receiver answer: 'ok', '4xx', '5xx', 'other_status', 'timeout',
    'connection', 'other_transport' or 'no_answer'."""
    code, err = F.col(http_status), F.coalesce(F.lower(F.col(error)), F.lit(""))
    return (F.when(success_code(http_status), F.lit("ok"))
            .when(code.between(400, 499), F.lit("4xx"))
            .when(code.between(500, 599), F.lit("5xx"))
            .when(code.isNotNull(), F.lit("other_status"))
            .when(err.rlike("timedout|timeout"), F.lit("timeout"))
            .when(err.rlike("econnreset|econnrefused|socket hang up|other side closed"),
                  F.lit("connection"))
            .when(err != "", F.lit("other_transport"))
            .otherwise(F.lit("no_answer")))


def receiver_error_trend(send_results: DataFrame) -> DataFrame:
    """Weekly failure rate of the receiver per error family.

    One row per (week starting Monday, failing family): failures, all attempts of that
    week, and their ratio. Weekly totals come from a window over the small per-family
    result, not from a second pass over the attempts.
    """
    attempts = distinct_attempts(send_results).select(
        F.to_date(F.date_trunc("week", "started_at")).alias("week"),
        error_family().alias("family"))
    per_family = attempts.groupBy("week", "family").agg(F.count(F.lit(1)).alias("failures"))
    week_total = F.sum("failures").over(Window.partitionBy("week"))
    return (per_family.withColumn("attempts", week_total)
            .where(F.col("family") != "ok")
            .select("week", "family", "failures", "attempts",
                    (F.col("failures") / F.col("attempts")).alias("rate")))


# DuckDB statements of the reports above, used by the tests.
DELIVERY_OUTCOME_SQL = """
SELECT attempt_id, any_value(msg_id) AS msg_id,
       CASE WHEN any_value(http_status) BETWEEN 200 AND 299 THEN 'COMPLETE' ELSE 'ERROR' END AS outcome,
       CASE WHEN any_value(http_status) BETWEEN 200 AND 299 THEN NULL
            ELSE coalesce('SOAP request failed with status ' || CAST(any_value(http_status) AS VARCHAR),
                          any_value(error), 'no response') END AS message
FROM send_results GROUP BY attempt_id
"""

DELIVERY_ATTEMPTS_PER_CASE_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM send_results WHERE voc_master_id IS NOT NULL)
SELECT voc_master_id, count(*) AS attempts,
       count(*) FILTER (WHERE http_status BETWEEN 200 AND 299) AS completes,
       count(*) FILTER (WHERE http_status IS NULL OR http_status NOT BETWEEN 200 AND 299) AS errors,
       min(started_at) AS first_started, max(started_at) AS last_started,
       arg_max_null(http_status, (started_at, attempt_id)) AS last_status
FROM a GROUP BY voc_master_id
"""

DAILY_DELIVERY_STATS_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM send_results)
SELECT CAST(started_at AS DATE) AS send_date, count(*) AS attempts,
       count(*) FILTER (WHERE http_status BETWEEN 200 AND 299) AS completes,
       count(*) FILTER (WHERE http_status IS NULL OR http_status NOT BETWEEN 200 AND 299) AS errors,
       count(*) FILTER (WHERE http_status IS NULL) AS no_answer,
       avg(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS mean_seconds
FROM a GROUP BY 1
"""

FAILURE_CATALOG_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM send_results)
SELECT http_status, error, count(*) AS attempts, count(DISTINCT voc_master_id) AS cases,
       min(started_at) AS first_seen, max(started_at) AS last_seen
FROM a WHERE http_status IS NULL OR http_status NOT BETWEEN 200 AND 299
GROUP BY http_status, error
"""

FAILURE_STREAKS_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM send_results WHERE voc_master_id IS NOT NULL),
s AS (
  SELECT voc_master_id,
         max((started_at, attempt_id)) FILTER (WHERE http_status BETWEEN 200 AND 299) AS last_ok,
         max((started_at, attempt_id)) AS last_any
  FROM a GROUP BY voc_master_id)
SELECT s.voc_master_id,
       count(*) FILTER (WHERE s.last_ok IS NULL OR (a.started_at, a.attempt_id) > s.last_ok) AS streak,
       any_value(s.last_ok) IS NOT NULL AS ever_succeeded,
       any_value(s.last_ok)[1] AS last_success_at,
       any_value(s.last_any)[1] AS last_failure_at
FROM a JOIN s USING (voc_master_id) GROUP BY s.voc_master_id
HAVING count(*) FILTER (WHERE s.last_ok IS NULL OR (a.started_at, a.attempt_id) > s.last_ok) >= 1
"""

KEYED_UPDATE_REJECTS_SQL = """
WITH l AS (
  SELECT voc_master_id, arg_max(attempt_id, (started_at, attempt_id)) AS attempt_id,
         arg_max_null(http_status, (started_at, attempt_id)) AS http_status
  FROM send_results WHERE voc_master_id IS NOT NULL GROUP BY voc_master_id)
SELECT * FROM l WHERE voc_master_id NOT IN (SELECT id FROM cases)
"""

RECEIVER_ERROR_TREND_SQL = """
WITH a AS (
  SELECT CAST(date_trunc('week', started_at) AS DATE) AS week,
         CASE WHEN http_status BETWEEN 200 AND 299 THEN 'ok'
              WHEN http_status BETWEEN 400 AND 499 THEN '4xx'
              WHEN http_status BETWEEN 500 AND 599 THEN '5xx'
              WHEN http_status IS NOT NULL THEN 'other_status'
              WHEN regexp_matches(lower(coalesce(error, '')), 'timedout|timeout') THEN 'timeout'
              WHEN regexp_matches(lower(coalesce(error, '')),
                   'econnreset|econnrefused|socket hang up|other side closed') THEN 'connection'
              WHEN coalesce(error, '') <> '' THEN 'other_transport'
              ELSE 'no_answer' END AS family
  FROM (SELECT DISTINCT ON (attempt_id) * FROM send_results)),
f AS (SELECT week, family, count(*) AS failures FROM a GROUP BY week, family),
t AS (SELECT week, sum(failures) AS attempts FROM f GROUP BY week)
SELECT f.week, f.family, f.failures, CAST(t.attempts AS BIGINT) AS attempts,
       f.failures / t.attempts AS rate
FROM f JOIN t USING (week) WHERE f.family <> 'ok'
"""
