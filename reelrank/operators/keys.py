"""Surrogate keys and dense indexes without a single-task global sort.

A global ``row_number()`` over an unpartitioned window sends every row to one task, and
``StringIndexer`` holds every label on the driver. Both keys here are built the way
``zipWithIndex`` works, in DataFrame operations: number rows inside ordered chunks, count
each chunk, and add the running total of the earlier chunks. The table of chunk sizes has one
row per input file or per partition, so it is small by construction and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.sources.tables import cut_lineage


def _running_offsets(sizes: DataFrame, order_cols: list[str], size_col: str) -> DataFrame:
    """Exclusive running total of ``size_col`` in ``order_cols`` order (one row per chunk)."""
    w = Window.orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn("__offset", F.coalesce(F.sum(size_col).over(w), F.lit(0)))


def file_order_ids(scan: DataFrame, id_col: str, first_cols: list[str] | None = None, id_type: str = "int") -> DataFrame:
    """Add ``id_col``: the row's 0-based position in file order (files by path, then rows).

    ``scan`` must be a direct Parquet scan, whose hidden ``_metadata`` column gives each row's
    file and index within the file. Ids are contiguous and repeat nothing, however the files
    were split into tasks. The offsets table has one row per file and is broadcast.
    """
    cols = scan.columns
    lead = [id_col] + (first_cols or [])
    rest = [c for c in cols if c not in lead]
    if len(scan.inputFiles()) <= 1:
        # One file: the row index is the id, with no offsets to compute.
        return scan.select(F.col("_metadata.row_index").cast(id_type).alias(id_col), *cols).select(*lead, *rest)
    pos = scan.select(
        *cols,
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.row_index").alias("__row"),
    )
    sizes = pos.groupBy("__file").agg(F.count(F.lit(1)).alias("__n"))
    offsets = _running_offsets(sizes, ["__file"], "__n").select("__file", "__offset")
    numbered = pos.join(F.broadcast(offsets), "__file").withColumn(
        id_col, (F.col("__offset") + F.col("__row")).cast(id_type)
    )
    return numbered.select(*lead, *rest)


def text_file_order_ids(scan: DataFrame, id_col: str) -> DataFrame:
    """``file_order_ids`` for text formats, which have no row index: rows of one file split
    are read in order by one task, so the position inside the split is the row's
    ``monotonically_increasing_id`` minus the split's smallest one. Splits are ordered by
    file path and start offset; the offsets table has one row per split and is broadcast."""
    cols = scan.columns
    pos = scan.select(
        *cols,
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__start"),
        F.monotonically_increasing_id().alias("__mid"),
    )
    pos = cut_lineage(pos)
    sizes = pos.groupBy("__file", "__start").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    offsets = _running_offsets(sizes, ["__file", "__start"], "__n").select("__file", "__start", "__first", "__offset")
    numbered = pos.join(F.broadcast(offsets), ["__file", "__start"]).withColumn(
        id_col, (F.col("__offset") + F.col("__mid") - F.col("__first")).cast("int")
    )
    return numbered.select(id_col, *cols)


def dense_index(
    counts: DataFrame,
    id_col: str,
    count_col: str,
    index_col: str,
    num_partitions: int | None = None,
    group_col: str | None = None,
) -> DataFrame:
    """Number the distinct ids of ``counts`` 0..n-1: most frequent first, equal counts by the
    id's decimal text ascending (so 10 precedes 2), as ``StringIndexer`` orders labels.
    With ``group_col`` each group is numbered from 0 on its own, in one shared sort.

    ``counts`` holds one row per distinct non-null id (per group). It is range-partitioned on
    the sort key and written once, so partition boundaries cannot move on recomputation;
    each row's index is its segment's offset plus its position inside the sorted partition.
    """
    spark = counts.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = counts.withColumn("__key_text", F.col(id_col).cast("string"))
    groups = [F.col(group_col).asc()] if group_col else []
    order = groups + [F.col(count_col).desc(), F.col("__key_text").asc()]
    ranged = keyed.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("__part", F.spark_partition_id()).withColumn("__mid", F.monotonically_increasing_id())
    ranged = cut_lineage(ranged)
    seg = ["__part"] + ([group_col] if group_col else [])
    sizes = ranged.groupBy(*seg).agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    w = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    if group_col:
        w = Window.partitionBy(group_col).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__n").over(w), F.lit(0))).select(*seg, "__first", "__offset")
    indexed = ranged.join(F.broadcast(offsets), seg).withColumn(
        index_col, (F.col("__offset") + F.col("__mid") - F.col("__first")).cast("int")
    )
    return indexed.drop("__part", "__mid", "__first", "__offset", "__key_text")


def ordered_ids(rows: DataFrame, order: list[str], id_col: str, first: int = 0) -> DataFrame:
    """Add ``id_col``: ``first``, ``first + 1`` and so on in the order of the ``order`` columns,
    which tell all rows apart. Like ``dense_index``, a range sort with one offset per partition."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    ranged = cut_lineage(ranged.withColumns({"__part": F.spark_partition_id(), "__mid": F.monotonically_increasing_id()}))
    sizes = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    offsets = _running_offsets(sizes, ["__part"], "__n").drop("__n")
    place = F.lit(first) + F.col("__offset") + F.col("__mid") - F.col("__first")
    return ranged.join(F.broadcast(offsets), "__part").withColumn(id_col, place.cast("int")).select(id_col, *rows.columns)
