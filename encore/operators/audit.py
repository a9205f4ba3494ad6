"""What joins of the songplays fact to its dimensions lose or multiply, without doing the joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.operators.dimensions import DIM_ARTISTS_SQL, DIM_SONGS_SQL, DIM_TIME_SQL, DIM_USERS_SQL
from encore.operators.facts import FACT_SONGPLAYS_SQL

#: Each dimension and the id by which the fact refers to it.
DIMENSION_IDS = {"songs": "song_id", "artists": "artist_id", "users": "user_id", "time": "ts"}


def star_join_audit(fact: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """One row per dimension: fact_rows, orphan_rows, joined_rows, repeated_ids and unused_ids.

    ``dimensions`` maps names of :data:`DIMENSION_IDS` to tables.  An id that
    the fact holds n times and the dimension m times gives n x m joined rows,
    so counting ids on both sides is enough: a popular song is one row of the
    counts, and the fact is read once for all dimensions.  Orphans are fact
    rows whose id is null or unknown; repeated ids stand on two or more
    dimension rows, unused ones on no fact row.
    """
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")

    def named(name: str) -> list[Column]:
        return [F.lit(name).alias("dimension"), F.col(DIMENSION_IDS[name]).cast("string").alias("id")]

    facts = fact.select(F.inline(F.array(*(F.struct(*named(name)) for name in dimensions)))).select(
        "*", one.alias("in_fact"), none.alias("in_dimension"))
    known = [table.where(F.col(DIMENSION_IDS[name]).isNotNull()).select(*named(name), none.alias("in_fact"), one.alias("in_dimension"))
             for name, table in dimensions.items()]
    # A row without counts for each dimension, so that empty ones are reported too.
    names = F.explode(F.array(*map(F.lit, dimensions))).alias("dimension")
    empty = fact.sparkSession.range(1).select(names, F.lit(None).cast("string").alias("id"), none.alias("in_fact"), none.alias("in_dimension"))
    ids = reduce(DataFrame.unionByName, known, facts.unionByName(empty)).groupBy("dimension", "id").agg(
        F.sum("in_fact").alias("n"), F.sum("in_dimension").alias("m"))
    return ids.groupBy("dimension").agg(
        F.sum("n").alias("fact_rows"), F.sum(F.when(F.col("m") == 0, F.col("n")).otherwise(0)).alias("orphan_rows"),
        F.sum(F.col("n") * F.col("m")).alias("joined_rows"), F.count(F.when(F.col("m") > 1, 1)).alias("repeated_ids"),
        F.count(F.when((F.col("n") == 0) & (F.col("m") > 0), 1)).alias("unused_ids"))


# The same result by real joins in SQL (DuckDB dialect), for the tests, over tables named song_data and log_data.
def _joined_sql(name: str, table: str) -> str:
    key = DIMENSION_IDS[name]
    return f"""
SELECT '{name}' AS dimension, (SELECT count(*) FROM fact) AS fact_rows,
       (SELECT count(*) FROM fact f WHERE NOT EXISTS (SELECT 1 FROM ({table}) d WHERE d.{key} = f.{key})) AS orphan_rows,
       (SELECT count(*) FROM fact f JOIN ({table}) d ON d.{key} = f.{key}) AS joined_rows,
       (SELECT count(*) FROM (SELECT {key} FROM ({table}) WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_ids,
       (SELECT count(DISTINCT {key}) FROM ({table}) d WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.{key} = d.{key})) AS unused_ids
"""


STAR_JOIN_AUDIT_SQL = f"WITH fact AS MATERIALIZED ({FACT_SONGPLAYS_SQL})" + "UNION ALL".join(
    _joined_sql(name, table) for name, table in zip(DIMENSION_IDS, (DIM_SONGS_SQL, DIM_ARTISTS_SQL, DIM_USERS_SQL, DIM_TIME_SQL)))
