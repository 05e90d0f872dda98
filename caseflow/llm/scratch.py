"""Intermediate tables in the shared folder that the session names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from caseflow.session import checkpoint_root

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchTable:
    """``df`` written once as a Parquet table below ``spark.checkpoint.dir``; ``rows`` scans it from there.

    This cuts the lineage: lost executors cost a new read of the table, not a new computation.
    What was shuffled for the table is deleted as soon as it is written, not when Spark's driver
    next collects its garbage.
    """

    def __init__(self, df: DataFrame):
        self._spark = df.sparkSession
        self._path = f"{checkpoint_root(self._spark)}/llm-{uuid.uuid4().hex}"
        before = self._spark.conf.get(FREE_SHUFFLES)
        self._spark.conf.set(FREE_SHUFFLES, "true")
        try:
            df.write.parquet(self._path)
        finally:
            self._spark.conf.set(FREE_SHUFFLES, before)
        self.rows = self._spark.read.schema(df.schema).parquet(self._path)

    def drop(self) -> None:
        """Free the disk space. Only for tables that nothing unwritten depends on any more."""
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame) -> DataFrame:
    """A scan of ``df`` as a scratch table that stays."""
    return ScratchTable(df).rows
