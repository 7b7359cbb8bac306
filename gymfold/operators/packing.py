"""Concatenate the texts of consecutive rows within each partition, without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

_MAX_PACK_BYTES = 64 << 10


def pack_texts(
    rows: DataFrame, separator: str, max_rows: int, by: Sequence[str] = ()
) -> DataFrame:
    """Concatenate the non-null ``text`` of up to ``max_rows`` consecutive rows with equal ``by``.

    Other columns come from each pack's first row. A pack holds at most 64 KB in addition to its
    first text. Texts are processed as binary, so they need not be valid UTF-8.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            texts = batch["text"]
            size_buckets = (
                np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
                // _MAX_PACK_BYTES
            )
            is_boundary = (np.diff(size_buckets) > 0) | (
                np.arange(1, len(batch)) % max_rows == 0
            )
            for keys in (batch[name] for name in by):
                is_boundary |= pc.not_equal(keys[1:], keys[:-1]).to_numpy(
                    zero_copy_only=False
                )
            offsets = np.flatnonzero(np.r_[True, is_boundary, True]).astype(np.int32)
            packs = pa.ListArray.from_arrays(offsets, texts)
            concatenated = pc.binary_join(
                packs, pa.scalar(separator.encode(), texts.type)
            )
            first_rows = batch.take(offsets[:-1])
            yield first_rows.set_column(
                batch.schema.get_field_index("text"), "text", concatenated
            )

    binary_rows = rows.withColumn("text", col("text").cast("binary"))
    packed = binary_rows.mapInArrow(pack_batches, binary_rows.schema.toNullable())
    return packed.withColumn("text", col("text").cast("string"))
