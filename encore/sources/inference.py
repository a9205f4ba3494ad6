"""Schema inference report for raw JSON Lines files.

Production reads declare their schemas; this report shows what Spark would
infer from the files, field by field, to review a new drop or to update a
declared schema.  Inference is Spark's own JSON inference over the files
(one distributed pass); only the resulting field list, a handful of names,
reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def schema_report(spark: SparkSession, schema: StructType) -> DataFrame:
    """One row per top-level field: its name and Spark type as DDL text."""
    rows = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    return spark.createDataFrame(rows, "field string, spark_type string")


def infer_json_schema(spark: SparkSession, glob: str) -> DataFrame:
    """Infer the schema of the JSON Lines files matching ``glob`` and report it.

    Struct fields come out sorted by name; integers mixed with decimals widen
    to double; a field mixing strings with anything becomes string; a field
    that is always null is string.  Names that differ only in case are fields of
    their own, which needs a session that tells them apart.  If any non-empty line fails to parse the
    report carries one more field, ``_corrupt_record``.
    """
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    return schema_report(spark, exact.read.json(glob).schema)
