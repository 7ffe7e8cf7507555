"""Raw Parquet inputs and the table store the jobs write to.

Raw inputs are read with declared schemas. Stored tables are Parquet folders under a store
root on shared storage. A table's folder holds one subfolder for each time it was replaced,
and readers take the latest one that Spark has marked complete: during a reload, or after one
that was stopped, they see the old table.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelrank import schemas


def read_input(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read raw table ``name`` (``<folder>/<name>.parquet``) with its declared schema."""
    schema = schema or schemas.RAW_INPUTS[name]
    return spark.read.schema(schema).parquet(posixpath.join(folder, f"{name}.parquet"))


def input_path(folder: str, name: str) -> str:
    return posixpath.join(folder, f"{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context). Only when neither is set does it fall back to a folder under the SQL warehouse,
    which is also shared storage, and registers it as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = posixpath.join(warehouse, "_reelrank_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and return a plan
    that reads it back.

    Used where a result feeds several jobs (cross-validation folds) or where recomputation
    could differ (sampled range boundaries). Unlike caching it survives executor loss, and
    unlike an RDD checkpoint it computes the plan only once and stays columnar.
    """
    spark = df.sparkSession
    path = posixpath.join(checkpoint_root(spark), "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.parquet(path)


def default_store_root(spark: SparkSession) -> str:
    """Folder for stored tables when the caller names none: a subfolder of the SQL warehouse."""
    return posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "reelrank")


class TableStore:
    """Named Parquet tables under one root folder.

    ``replace`` writes a new version and switches readers over when it is complete, ``append``
    adds to the current version (creating the table on first use) and ``create`` fails when
    the table exists and leaves it unchanged. Earlier versions stay for jobs that still read
    them; all but the latest can be deleted when none does. ``register`` exposes a stored
    table as a temporary view so SQL can name it.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or default_store_root(spark)

    def _versions(self, name: str) -> list[tuple[str, bool]]:
        """The table's version folders in order, each with whether it is complete."""
        jpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        folder = jpath(posixpath.join(self.root, name))
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(folder):
            return []
        found = sorted(f.getPath().toString() for f in fs.listStatus(folder) if f.getPath().getName().startswith("version-"))
        return [(path, fs.exists(jpath(path, "_SUCCESS"))) for path in found]

    def path(self, name: str) -> str | None:
        """Folder of the current version of a table; None when there is no such table."""
        return next((path for path, complete in reversed(self._versions(name)) if complete), None)

    def _next_path(self, name: str) -> str:
        versions = self._versions(name)
        number = int(posixpath.basename(versions[-1][0]).split("-")[1]) + 1 if versions else 1
        return posixpath.join(self.root, name, f"version-{number:08d}-{uuid.uuid4().hex[:8]}")

    def _write(self, df: DataFrame, name: str, mode: str, path: str) -> DataFrame:
        df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").mode(mode).parquet(path)
        return self.read(name)

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        return self._write(df, name, "errorifexists", self._next_path(name))

    def append(self, df: DataFrame, name: str) -> DataFrame:
        return self._write(df, name, "append", self.path(name) or self._next_path(name))

    def create(self, df: DataFrame, name: str) -> DataFrame:
        return self._write(df, name, "errorifexists", self.path(name) or self._next_path(name))

    def exists(self, name: str) -> bool:
        return self.path(name) is not None

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        path = self.path(name)
        if path is None:
            raise FileNotFoundError(f"no stored table {name} under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def register(self, name: str, view: str | None = None) -> DataFrame:
        df = self.read(name)
        df.createOrReplaceTempView(view or name)
        return df

    def store_query(self, name: str, sql: str, args: dict | None = None) -> DataFrame:
        """Run ``sql`` (values bound from ``args``), store its result as table ``name``,
        replacing an earlier one, and register it for SQL under that name."""
        self.replace(self.spark.sql(sql, args=args or {}), name)
        return self.register(name)

