"""Run SQL text against registered tables.

Values are bound as named parameters (``:name``), never spliced into the text; a failing
statement raises; an empty result is still a typed DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Execute ``text`` with ``args`` bound; errors propagate to the caller."""
    return spark.sql(text, args=args or {})


def run_sql_file(spark: SparkSession, path: str, args: dict | None = None) -> DataFrame:
    """Execute the single statement stored in the text file at ``path``."""
    text = "\n".join(r.value for r in spark.read.text(path, wholetext=True).collect())
    return run_sql(spark, text, args)


def quote_identifier(name: str) -> str:
    """Back-quote an identifier for SQL text, doubling embedded back-quotes."""
    return "`" + name.replace("`", "``") + "`"
