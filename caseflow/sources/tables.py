"""Typed reads of the case tables.

Every table is read with its declared schema, never an inferred one. Parquet carries its
own column types; if a stored column does not have the declared type the read fails
instead of silently casting, because a wrong type in a key column would make every join
on it miss.
"""

from __future__ import annotations

from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CASES = _schema(
    ("id", S), ("voc_no", S), ("voc_type", S), ("status", S), ("created_at", TS),
    ("updated_at", TS), ("created_by", S), ("updated_by", S), ("is_deleted", T.BooleanType()),
    ("deleted_at", TS), ("cancel_reason", S), ("main_voc_master_id", S), ("keycode", S),
    ("request_type", S), ("topic", S), ("issue", S), ("sub_issue", S), ("import_batch_id", S),
    ("last_run_date", TS), ("last_run_status", S),
)

CASE_DETAILS = _schema(
    ("id", S), ("voc_master_id", S), ("first_name", S), ("last_name", S), ("citizen_id", S),
    ("phone", S), ("email", S), ("contact_postal", S), ("details", S),
    ("severity_level", T.ShortType()), ("cc_code", S), ("accept_terms", T.BooleanType()),
    ("created_at", TS), ("updated_at", TS),
)

TAXONOMY_MAP = _schema(
    ("id", T.IntegerType()), ("request_type_id", S), ("request_type_name", S), ("topic_id", S),
    ("topic_name", S), ("issue_id", S), ("issue_name", S), ("sub_issue_id", S),
    ("sub_issue_name", S), ("cc_code", S), ("created_at", TS), ("updated_at", TS),
)

STATUS_MAP = _schema(
    ("id", T.IntegerType()), ("status_th", S), ("mapping_topic", S), ("status_en", S),
    ("group_status", S), ("is_cus_visible", T.BooleanType()), ("cc_maping", S),
    ("smartplus_status", S),
)

TRACKING_NOTES = _schema(
    ("id", S), ("voc_master_id", S), ("status", S), ("detail", S), ("created_at", TS),
    ("updated_at", TS), ("created_by", S), ("root_cause", S),
    ("customer_overall_rating", T.IntegerType()), ("is_unfounded", T.BooleanType()),
    ("forwarded_to", S),
)

WORK_ITEMS = _schema(
    ("msg_id", T.LongType()), ("queue", S), ("job_name", S), ("enqueued_at", TS),
    ("attempts_made", T.IntegerType()), ("payload", S),
)

SEND_RESULTS = _schema(
    ("attempt_id", T.LongType()), ("msg_id", T.LongType()), ("voc_master_id", S),
    ("started_at", TS), ("finished_at", TS), ("http_status", T.IntegerType()), ("error", S),
    ("response_body", S),
)

JOBS = _schema(
    ("id", T.LongType()), ("name", S), ("status", S), ("is_run", T.BooleanType()),
    ("created_at", TS), ("updated_at", TS),
)

JOB_STARTS = _schema(
    ("request_id", T.LongType()), ("job_id", S), ("requested_at", TS), ("via", S),
)

EVENTS = _schema(
    ("event_id", T.LongType()), ("ts", TS), ("user_id", T.LongType()), ("event_type", S),
    ("value", T.DoubleType()), ("props", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "cases": CASES,
    "case_details": CASE_DETAILS,
    "taxonomy_map": TAXONOMY_MAP,
    "status_map": STATUS_MAP,
    "tracking_notes": TRACKING_NOTES,
    "work_items": WORK_ITEMS,
    "send_results": SEND_RESULTS,
    "jobs": JOBS,
    "job_starts": JOB_STARTS,
    "events": EVENTS,
}


class SchemaMismatch(ValueError):
    """A stored table does not have the declared column types."""


def check_schema(stored: T.StructType, declared: T.StructType, source: str) -> None:
    """Raise unless every declared column is stored with exactly the declared type."""
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        found = stored_types.get(field.name)
        if found is None:
            problems.append(f"{field.name}: missing")
        elif found != field.dataType:
            problems.append(f"{field.name}: stored {found.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))


# Tables (by the files they consist of) whose types were already checked, per Spark application.
_CHECKED: set[tuple[str, str, str, int]] = set()


def table_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a whole Parquet table with its declared schema, unordered.

    The types in the footers of all files are compared in tasks (metadata only, no data
    pass), again whenever the table has other files. The scan itself keeps Parquet's
    column pruning and filter pushdown.
    """
    scan = spark.read.schema(schema).parquet(path)
    key = (spark.sparkContext.applicationId, path, schema.json(), hash(frozenset(scan.inputFiles())))
    if key not in _CHECKED:
        try:
            stored = spark.read.option("mergeSchema", "true").parquet(path).schema
        except Py4JJavaError as error:
            if "CANNOT_MERGE_SCHEMAS" not in str(error.java_exception):
                raise
            raise SchemaMismatch(f"{path}: its files store a column with different types") from error
        check_schema(stored, schema, path)
        _CHECKED.add(key)
    return scan


def jdbc_table_scan(spark: SparkSession, url: str, table: str, schema: T.StructType,
                    properties: dict[str, str] | None = None,
                    predicates: list[str] | None = None) -> DataFrame:
    """Read a database table through a JDBC driver that the user puts on the classpath.

    Times are read zone-less, the stored column types must equal the declared ones, and
    only the declared columns are kept. ``predicates`` (one WHERE clause per partition,
    for example ranges or hash buckets of the key) split the read over many tasks;
    without them the whole table comes through a single connection.
    """
    options = {"preferTimestampNTZ": "true", **(properties or {})}
    if predicates:
        df = spark.read.options(**options).jdbc(url, table, predicates=predicates)
    else:
        df = spark.read.options(**options).jdbc(url, table)
    check_schema(df.schema, schema, table)
    return df.select(*[f.name for f in schema.fields])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


class CaseTables:
    """Lazy, typed access to the tables of one data folder (``<folder>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return table_scan(self.spark, table_path(self.folder, name), SCHEMAS[name])

    @cached_property
    def cases(self) -> DataFrame:
        return self.read("cases")

    @cached_property
    def case_details(self) -> DataFrame:
        return self.read("case_details")

    @cached_property
    def taxonomy_map(self) -> DataFrame:
        return self.read("taxonomy_map")

    @cached_property
    def status_map(self) -> DataFrame:
        return self.read("status_map")

    @cached_property
    def tracking_notes(self) -> DataFrame:
        return self.read("tracking_notes")

    @cached_property
    def work_items(self) -> DataFrame:
        return self.read("work_items")

    @cached_property
    def send_results(self) -> DataFrame:
        return self.read("send_results")

    @cached_property
    def jobs(self) -> DataFrame:
        return self.read("jobs")

    @cached_property
    def job_starts(self) -> DataFrame:
        return self.read("job_starts")

    @cached_property
    def events(self) -> DataFrame:
        return self.read("events")
