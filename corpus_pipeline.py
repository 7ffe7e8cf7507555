"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the session, the documents its predecessor kept and the folder of raw tables.
``run`` writes every stage's result to the shared checkpoint folder and reads it again, so a
lost executor costs one stage at most. All stages but the last return documents with their
columns unchanged. Null and empty texts are documents like others: as copies of each other, one
of them stays. Ids must be unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.exact_dedup import drop_exact_duplicates
from reelrank.llm.frames import table
from reelrank.llm.near_dedup import drop_near_duplicates
from reelrank.llm.packing import pack_documents
from reelrank.llm.secret_scan import mask_secrets
from reelrank.llm.toxicity import drop_toxic
from reelrank.sources.tables import cut_lineage


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents predicted to be toxic."""
    return drop_toxic(docs, table(spark, folder, "labels"))


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each text."""
    return drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mask; every document stays, null texts as they are. A
    column ``n_chars`` follows the new text."""
    clean = docs.withColumn("text", mask_secrets("text"))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
