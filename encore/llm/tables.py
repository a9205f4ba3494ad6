"""Reading corpus tables and staging intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import work_dir


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, which cuts its lineage.

    A lost executor then costs a reread of the table, not of everything before it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_documents(documents: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose ``doc_id`` is among ``kept``'s, one row per id and text.

    Different texts under one id stay together, as a decision cannot tell them
    apart, and rows without an id cannot be named by a decision and stay.
    Documents move once, by id: the join and the choice of one row share that
    shuffle.
    """
    ids = stage(kept.select("doc_id").where("doc_id IS NOT NULL"), "kept_ids")
    named = documents.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.unionByName(documents.where(F.col("doc_id").isNull())).select(documents.columns)
