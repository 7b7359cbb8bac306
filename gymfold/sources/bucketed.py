"""Read and write Spark bucketed tables, which can be joined without a shuffle.

Spark keeps bucketing metadata only in its catalog, so each session that reads a bucketed directory
registers it as an external table, with a name derived from its path.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

# Small enough for a filter on the first key to skip most of a file, large enough for full scans.
_PAGE_ROWS = 1024


def write_bucketed(
    df: DataFrame, path: str, bucket_cols: Sequence[str], num_buckets: int
) -> None:
    """Write ``df`` bucketed and sorted by ``bucket_cols``, with one file per bucket."""
    (
        df.repartition(num_buckets, *bucket_cols)
        .write.bucketBy(num_buckets, *bucket_cols)
        .sortBy(*bucket_cols)
        .option("parquet.page.row.count.limit", _PAGE_ROWS)
        .saveAsTable(_catalog_name(path), format="parquet", path=path)
    )


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema_ddl: str,
    bucket_cols: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    table_name = _catalog_name(path)
    keys = ", ".join(bucket_cols)
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({schema_ddl}) USING parquet CLUSTERED BY ({keys})"
        f" SORTED BY ({keys}) INTO {num_buckets} BUCKETS LOCATION '{escaped_path}'"
    )
    return spark.table(table_name)


def _catalog_name(path: str) -> str:
    return f"gymfold_{sha256(path.encode()).hexdigest()[:32]}"
