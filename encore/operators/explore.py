"""Interactive exploration helpers: previews, limits, SQL over named views, typed UDFs."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def limit_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows of ``df``, in no order; stops scanning once it has them."""
    return df.limit(n)


def preview_table(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows sorted by every column left to right, nulls first.

    Planned as a per-partition top-n merged on one node, so a preview of a
    huge table moves only n rows per task.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)


def register_views(spark: SparkSession, **tables: DataFrame) -> None:
    """Register DataFrames as temporary views so users can query them with SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql(spark: SparkSession, query: str) -> DataFrame:
    """Run Spark SQL over the registered views."""
    return spark.sql(query)


def typed_udf(fn: Callable[[pd.Series], pd.Series], return_type: str) -> Callable[..., Column]:
    """Wrap a vectorized Python function as an Arrow-batched pandas UDF with a declared type.

    Declaring the type matters: an untyped UDF returns strings, and a chain of
    them only sees numbers when Spark happens to fuse the calls.
    """
    return F.pandas_udf(fn, return_type)
