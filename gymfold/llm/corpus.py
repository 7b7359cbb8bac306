"""Helpers for reading a corpus, applying Arrow kernels to its texts and sampling training data."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64
from pyspark.sql.types import StructType

from gymfold.session import configure, set_defaults

Folder = str | os.PathLike
Kernel = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]

_NUM_FOLDS = 5
_SLICE_SIZE = 1 << 20
_ROW_OVERHEAD = 512
# Keep batches small: each has two off-heap copies in the JVM and another in the Python worker.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * _SLICE_SIZE)}


def read_table(spark: SparkSession, folder: Folder, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{os.fspath(folder)}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % _NUM_FOLDS == 0, lit(True))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int
) -> DataFrame:
    """Sample up to ``max_docs`` documents, returning ``doc_id``, ``text`` and a binary ``label``.

    Sampling is deterministic, based on a hash of the id. Labels other than 0 and 1 are ignored, and
    a document with both labels is labelled 1.
    """
    int_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    sampled_labels = (
        int_labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_docs)
    )
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")


def columns_except(names: Sequence[str], excluded: Sequence[str]) -> list[Column]:
    """Return the named columns except ``excluded``, quoted to allow special characters."""
    selected = (name for name in names if name.lower() not in excluded)
    return [col("`" + name.replace("`", "``") + "`") for name in selected]


def map_texts(
    docs: DataFrame, kernel: Kernel, schema: str, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Apply ``kernel`` to ``text`` and return ``keep_cols`` followed by the ``schema`` columns.

    The kernel receives full texts in batches of about 1 MB, with nulls replaced by empty strings.
    """
    texts = coalesce(col("text").cast("string"), lit(""))
    return map_values(docs, texts, lambda: kernel, schema, keep_cols)


def map_values(
    df: DataFrame,
    value: Column,
    make_kernel: Callable[[], Kernel],
    schema: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Like ``map_texts``, for any non-null string or array column, with one kernel per partition.

    Python workers are reused across tasks, so unused memory is released after every batch.
    """
    set_defaults(df.sparkSession, _SMALL_BATCH_CONF)
    added_schema = StructType.fromDDL(schema)
    input_df = df.select(
        *columns_except(keep_cols, added_schema.names),
        value.alias(added_schema.names[0]),
    )
    output_schema = StructType(input_df.schema.fields[:-1] + added_schema.fields)
    output_names = output_schema.names

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = None
        for batch in batches:
            kernel = kernel or make_kernel()
            for *passthrough, values in (
                sub_batch.columns for sub_batch in _slice_batch(batch)
            ):
                values = (
                    values.cast(pa.string())
                    if values.type == pa.large_string()
                    else values
                )
                yield pa.record_batch(
                    [*passthrough, *kernel(values)], names=output_names
                )
            pa.default_memory_pool().release_unused()

    return input_df.toDF(*map(str, range(len(input_df.columns)))).mapInArrow(
        apply_kernel, output_schema
    )


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries so that kernel memory use is independent of batch size."""
    values = batch.columns[-1]
    size_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(size_fn(values).to_numpy() + _ROW_OVERHEAD, dtype=np.int64)
        // _SLICE_SIZE
    )
    _, starts, sizes = np.unique(slice_ids, return_index=True, return_counts=True)
    return (batch.slice(start, size) for start, size in zip(starts, sizes))
