"""Keyed tables kept as one contribution per run or micro-batch.

Each contribution is a sub-folder that is written whole and replaced when the
same run or batch is written again, so a repeated write changes nothing and a
write costs what its own rows cost.  The table's rows are what the contributions
add up to; readers merge them by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwords.sources.storage import exists


def put(rows: DataFrame, table: str, run: str | int, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``rows`` as the contribution of ``run``, replacing an earlier one."""
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{table}/run={run}")


def contributions(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All contributions with their ``run`` as string; no rows if there is no table yet."""
    schema += ", run string"
    return spark.read.schema(schema).parquet(table) if exists(spark, table) else spark.createDataFrame([], schema)
