"""Named Parquet tables in one folder: ``<folder>/<name>.parquet``.

The project's own tables are read with their declared schemas, which spares
a schema-inference job per read and fails fast on a table of another shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "news_raw": "file string, offset bigint, received_at timestamp, value string",
    "lexicon": "word string, tag string",
    "stop_words": "word string",
    "index_snapshot": "value string",
    "saved_counts": "word string, freq bigint",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of ``folder``."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")
