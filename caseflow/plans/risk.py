"""Delivery failure risk: learn from past receiver answers which sends will be rejected.

Each delivery attempt is labelled 1 when the receiver gave no answer or a non-2xx code.
Attempts before a cutoff train a random forest (Spark ML, distributed);
later attempts are scored with a failure probability. Features come only from the case
tables, the attempt's work item and the labels of training attempts:

- the case's work status and sync status, and whether its taxonomy keys are complete;
- the payload that would be sent: lengths of the latest note and the envelope, and
  whether any value holds XML metacharacters;
- the note that was current when the attempt was sent (an as-of join on the case and
  the send time): whether there was one, its length and whether it held XML
  metacharacters;
- the work item: delivery attempts so far and hours between queueing and sending;
- the case's failure history among training attempts (leave-one-out for training rows,
  so a row never sees its own label).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.predicates import ntz, success_code
from caseflow.functions.render import soap_envelope, unsafe_xml
from caseflow.operators.asof import asof_latest
from caseflow.operators.delivery import distinct_attempts, seconds_between
from caseflow.plans.summary import case_payload
from caseflow.sources.store import TableStore
from caseflow.sources.tables import CaseTables

TRAIN_CUTOFF = datetime(2026, 1, 1)

CATEGORICAL = ("status", "last_run_status")
NUMERIC = ("history_attempts", "history_rate", "note_length", "envelope_length",
           "unsafe_payload", "incomplete_taxonomy", "attempts_made", "queue_hours",
           "start_hour", "had_note", "sent_note_length", "sent_note_unsafe")

# Weight of the overall failure rate when smoothing a case's own rate.
PRIOR_WEIGHT = 5.0


def labelled_attempts(tables: CaseTables) -> DataFrame:
    """One row per attempt with its label and the features that do not use labels."""
    attempts = distinct_attempts(tables.send_results).select(
        "attempt_id", "msg_id", "voc_master_id", "started_at",
        (~success_code("http_status")).cast("int").alias("label"))
    items = tables.work_items.dropDuplicates(["msg_id"]).select(
        "msg_id", "attempts_made", "enqueued_at")
    payload = case_payload(tables)
    case_features = tables.cases.select(
        F.col("id").alias("voc_master_id"), "status", "last_run_status",
        (F.col("request_type").isNull() | F.col("topic").isNull() | F.col("issue").isNull()
         | F.col("sub_issue").isNull()).cast("double").alias("incomplete_taxonomy"))
    payload_features = payload.select(
        F.col("id").alias("voc_master_id"),
        F.coalesce(F.length("detail"), F.lit(0)).cast("double").alias("note_length"),
        F.length(soap_envelope(escape=False)).cast("double").alias("envelope_length"),
        (unsafe_xml("voc_no") | unsafe_xml("cc_code") | unsafe_xml("desc") | unsafe_xml("status")
         | unsafe_xml("detail")).cast("double").alias("unsafe_payload"))
    notes = tables.tracking_notes.select(
        "voc_master_id", "created_at", F.col("id").alias("note_id"),
        F.length("detail").cast("double").alias("length"),
        unsafe_xml("detail").cast("double").alias("unsafe"))
    sent_note = asof_latest(attempts.withColumn("_left_id", F.col("attempt_id")), notes,
                            "voc_master_id", "started_at", "created_at", ["note_id"],
                            ["length", "unsafe"], bucket="week", out="_note").select(
        "attempt_id", F.col("_note").isNotNull().cast("double").alias("had_note"),
        F.col("_note.length").alias("sent_note_length"),
        F.col("_note.unsafe").alias("sent_note_unsafe"))
    joined = (attempts.join(items, on="msg_id", how="left")
              .join(case_features, on="voc_master_id", how="left")
              .join(payload_features, on="voc_master_id", how="left")
              .join(sent_note, on="attempt_id", how="left"))
    return joined.select(
        "had_note", "sent_note_length", "sent_note_unsafe",
        "attempt_id", "voc_master_id", "started_at", "label", "status", "last_run_status",
        "incomplete_taxonomy", "note_length", "envelope_length", "unsafe_payload",
        F.col("attempts_made").cast("double").alias("attempts_made"),
        (seconds_between("enqueued_at", "started_at") / 3600.0).alias("queue_hours"),
        F.hour("started_at").cast("double").alias("start_hour"))


def with_history(rows: DataFrame, train: DataFrame) -> DataFrame:
    """Add each case's smoothed failure rate among training attempts.

    Training rows leave their own label out; the overall rate is the prior.
    """
    prior = train.agg(F.avg("label").alias("_prior"), F.lit(1).alias("_k"))
    per_case = (train.where(F.col("voc_master_id").isNotNull()).groupBy("voc_master_id")
                .agg(F.count(F.lit(1)).alias("_n"), F.sum("label").alias("_fails")))
    is_train = F.col("started_at") < ntz(TRAIN_CUTOFF)
    n = F.coalesce(F.col("_n"), F.lit(0)) - F.when(is_train, 1).otherwise(0)
    fails = F.coalesce(F.col("_fails"), F.lit(0)) - F.when(is_train, F.col("label")).otherwise(0)
    rate = (fails + F.lit(PRIOR_WEIGHT) * F.col("_prior")) / (n + F.lit(PRIOR_WEIGHT))
    return (rows.withColumn("_k", F.lit(1))
            .join(F.broadcast(prior), on="_k")
            .join(per_case, on="voc_master_id", how="left")
            .withColumn("history_attempts", n.cast("double"))
            .withColumn("history_rate", rate.cast("double"))
            .drop("_k", "_prior", "_n", "_fails"))


def risk_pipeline(seed: int = 7) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
                for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + list(NUMERIC),
                                outputCol="features", handleInvalid="keep")
    # Shallow trees with large leaves: the failure signal is a few strong effects (case
    # history, status, the note sent), and deeper trees overfit short histories. A forest
    # grows all its trees level by level in the same passes over the data.
    model = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=60,
                                   maxDepth=5, minInstancesPerNode=20, seed=seed)
    return Pipeline(stages=indexers + [encoder, assembler, model])


def _prepared(rows: DataFrame) -> DataFrame:
    filled = rows.fillna({c: "(none)" for c in CATEGORICAL})
    return filled.fillna({c: 0.0 for c in NUMERIC})


def prepared_attempts(tables: CaseTables) -> DataFrame:
    """Every attempt with its label and all model features.

    The failure history is computed from the attempt labels alone (a narrow scan), not
    from the feature rows, so the feature joins run once.
    """
    labels = distinct_attempts(tables.send_results).select(
        "voc_master_id", "started_at", (~success_code("http_status")).cast("int").alias("label"))
    train = labels.where(F.col("started_at") < ntz(TRAIN_CUTOFF))
    return _prepared(with_history(labelled_attempts(tables), train))


def train_risk_model(featured: DataFrame, model_path: str | None = None) -> PipelineModel:
    """Fit on the attempts before the cutoff; optionally save the model for later scoring.

    The rows are spread over as many partitions as the session uses for shuffles. The
    forest samples rows by partition, so another number gives a slightly different model.
    """
    train = (featured.where(F.col("started_at") < ntz(TRAIN_CUTOFF))
             .repartition("attempt_id").sortWithinPartitions("attempt_id"))
    model = risk_pipeline().fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def score_attempts(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``attempt_id`` and ``risk`` (probability of failure) for prepared rows."""
    scored = model.transform(rows)
    return scored.select("attempt_id",
                         vector_to_array("probability")[1].cast("double").alias("risk"))


def delivery_failure_risk(tables: CaseTables, store: TableStore | None = None) -> DataFrame:
    """Train on attempts before the cutoff and score every later attempt.

    The feature table is persisted while the pipeline stages make their passes over it.
    With a ``store``, the model is saved under ``model`` and the scores are written under
    ``scores`` and returned from there.
    """
    featured = prepared_attempts(tables).persist()
    try:
        model = train_risk_model(featured, store.path("model") if store else None)
        scored = score_attempts(model, featured.where(F.col("started_at") >= ntz(TRAIN_CUTOFF)))
        if store is None:
            return scored.checkpoint()
        return store.write("scores", scored)
    finally:
        featured.unpersist()


def test_labels(tables: CaseTables) -> DataFrame:
    """Labels of the scored attempts, for evaluating held-out accuracy."""
    rows = labelled_attempts(tables)
    return rows.where(F.col("started_at") >= ntz(TRAIN_CUTOFF)).select("attempt_id", "label")
