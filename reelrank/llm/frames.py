"""Shared plumbing of the text operators: reading tables, folds, samples, column-wise maps."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<bigint>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, as ``doc_id`` and ``text``: other columns cannot clash."""
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def fold(id_col: str | Column, folds: int) -> Column:
    """Fold 0..folds-1 of a row: crc32 of its id's decimal text."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.pmod(F.crc32(c.cast("string").cast("binary")), F.lit(folds))


def arrow_schema(ddl: str) -> pa.Schema:
    return pa.schema([(name, _TYPES[kind]) for name, kind in (f.split(" ") for f in ddl.split(", "))])


def record_batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], type=f.type) for f in schema], schema=schema)


def map_batches(df: DataFrame, make: Callable[[], Callable[..., dict]], ddl: str, rows: int | None = None) -> DataFrame:
    """Map Arrow batches to new columns. ``make()`` runs once per task and returns a function
    that takes the batch's columns as lists, in order, and returns a dict of columns. It gets at most ``rows`` rows at a time."""
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = None
        for batch in batches:
            step = step or make()
            size = rows or max(batch.num_rows, 1)
            for at in range(0, max(batch.num_rows, 1), size):
                yield record_batch(step(*[c.to_pylist() for c in batch.slice(at, size).columns]), schema)

    return df.mapInArrow(run, ddl)


def bounded_sample(df: DataFrame, id_col: str, rows: int, by: str | None = None) -> DataFrame:
    """A repeatable sample of about ``rows`` rows (of each value of ``by``), or all of them
    when there are fewer. Rows are chosen by a hash of their id, so nothing is sorted and no
    group is gathered. ``by`` must have few distinct values: their counts pass the driver."""
    u = F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    if by is None:
        n = df.count()
        return df if n <= rows else df.where(u < F.lit(rows / n))
    keep = F.lit(False)
    for r in df.groupBy(by).count().collect():
        same = F.col(by).eqNullSafe(F.lit(r[by]))
        keep = keep | (same if r["count"] <= rows else same & (u < F.lit(rows / r["count"])))
    return df.where(keep)
