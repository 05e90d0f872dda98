"""Write side of the case jobs: output tables below one shared root folder.

Parquet files are immutable and no transactional table format is assumed, so jobs never
update in place. They write new tables (or new partitions of an append-only table) and
read their results back from what was written. Reading back matters for jobs with side
effects: the returned DataFrame is a scan of the stored rows, so evaluating it again
does not recompute, re-claim or re-send anything.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException


class TableStore:
    """Named Parquet tables under ``root`` (a shared folder on a cluster).

    Every ``write`` makes a new numbered version and leaves the earlier ones alone. Readers,
    also those of other processes, get the latest complete version, so a job may read a
    table and write its successor. Appended and batch-partitioned tables have no versions.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def numbered(self, name: str, folder: str, marker: str = "") -> list[int]:
        """Numbers that end the names of subfolders ``folder`` of a table, if they hold ``marker``."""
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/{folder}*{marker}")
        files = hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        found = [str(status.getPath()) for status in files.globStatus(hadoop_path) or ()]
        return sorted(int(re.findall(rf"/{folder}(\d+)", path)[-1]) for path in found)

    def _versions(self, name: str, marker: str = "") -> list[int]:
        """Numbers of the versions whose folder holds ``marker``; without it, of all versions."""
        return self.numbered(name, "version-", marker)

    def current_path(self, name: str) -> str:
        """Where the latest complete version of a table lies, or the table if it has none."""
        complete = self._versions(name, "/_SUCCESS")
        return f"{self.path(name)}/version-{complete[-1]}" if complete else self.path(name)

    def exists(self, name: str) -> bool:
        """Whether table ``name`` has been written (its folder can be read)."""
        try:
            self.spark.read.parquet(self.current_path(name)).schema
        except AnalysisException:
            return False
        return True

    def read_or_empty(self, name: str, schema) -> DataFrame:
        """The stored table, or an empty frame of ``schema`` when nothing was written."""
        if self.exists(name):
            return self.spark.read.schema(schema).parquet(self.current_path(name))
        return self.spark.createDataFrame([], schema)

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame:
        reader = self.spark.read
        if like is not None:
            reader = reader.schema(like.schema)
        return reader.parquet(self.current_path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write the next version of table ``name`` and return a scan of its stored rows."""
        path = f"{self.path(name)}/version-{max(self._versions(name), default=0) + 1}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_buckets(self, name: str, df: DataFrame, key: str, buckets: int = 32) -> DataFrame:
        """As ``write``, with the rows in buckets by a hash of ``key``.

        Frames that this returned join and group by their keys without a shuffle, if they have
        as many buckets. Other readers find an ordinary table.
        """
        path = f"{self.path(name)}/version-{max(self._versions(name), default=0) + 1}"
        # Only the catalog knows buckets. The entry is dropped again; the files are not its own and stay.
        entry = f"buckets_{uuid.uuid4().hex}"
        df.write.format("parquet").bucketBy(buckets, key).option("path", path).saveAsTable(entry)
        rows = self.spark.table(entry)
        self.spark.sql(f"DROP TABLE {entry}")
        return rows

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def replace_partitions(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Overwrite only the partitions present in ``df``; others stay as they are.

        Writing the same batch again (a retried job or micro-batch) replaces that batch
        instead of adding a second copy.
        """
        (df.write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy(*partition_by)
           .parquet(self.path(name)))

    def replace_batch(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Make ``df`` the whole content of one ``batch_id`` partition, also when it has no rows."""
        df.write.mode("overwrite").parquet(f"{self.path(name)}/batch_id={batch_id}")

    def read_partition(self, name: str, like: DataFrame, column: str, value) -> DataFrame:
        return self.read(name, like=like).where(F.col(column) == F.lit(value))


class KeyedTable:
    """A stored table in buckets by a hash of its key: a change rewrites only the buckets it touches.

    Each change writes its buckets to a folder of its own, then a small list that says where each
    bucket lies now. Readers see the state before or after a change, never between. One job at a
    time may change a table.
    """

    def __init__(self, store: TableStore, name: str, key: str, schema: T.StructType, buckets: int = 32):
        self.store, self.name, self.key, self.schema = store, name, key, schema
        self.bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")

    def exists(self) -> bool:
        return self.store.exists(f"{self.name}/places")

    def _places(self) -> dict[int, int]:
        """The change that last wrote each bucket; empty buckets are left out."""
        places = self.store.read_or_empty(f"{self.name}/places", "bucket int, change int")
        return {row.bucket: row.change for row in places.collect()}

    def _scan(self, places: dict[int, int]) -> DataFrame:
        paths = [f"{self.store.path(self.name)}/change-{change}/bucket={bucket}" for bucket, change in places.items()]
        spark = self.store.spark
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        return self._scan(self._places())

    def rows_near(self, keys: DataFrame) -> DataFrame:
        """The rows of all buckets that ``keys`` touch, so those of these keys among others."""
        touched = {row.bucket for row in keys.select(self.bucket).distinct().collect()}
        return self._scan({b: change for b, change in self._places().items() if b in touched})

    def _write(self, rows: DataFrame, places: dict[int, int]) -> None:
        change = max(self.store.numbered(self.name, "change-"), default=0) + 1
        rows = rows.select(*self.schema.names)
        (rows.withColumn("bucket", self.bucket).repartition("bucket").write.partitionBy("bucket")
         .parquet(f"{self.store.path(self.name)}/change-{change}"))
        written = self.store.numbered(f"{self.name}/change-{change}", "bucket=")
        now = places | dict.fromkeys(written, change)
        self.store.write(f"{self.name}/places", self.store.spark.createDataFrame(list(now.items()), "bucket int, change int").coalesce(1))

    def write(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole table."""
        self._write(rows, {})

    def replace(self, keys: DataFrame, rows: DataFrame) -> None:
        """Put ``rows`` in the place of all rows with one of ``keys`` (a column named as the key)."""
        places = self._places()
        touched = {row.bucket for row in keys.select(self.bucket).distinct().collect()}
        if touched:
            kept = self._scan({b: change for b, change in places.items() if b in touched}).join(keys, on=self.key, how="left_anti")
            self._write(kept.select(*self.schema.names).unionByName(rows.select(*self.schema.names)),
                        {b: change for b, change in places.items() if b not in touched})
