"""Deduplication and distinct-count helpers for streaming DataFrames."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream_df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Streaming ``dropDuplicates`` has no partial aggregation, so it would shuffle every duplicate of
    a row to one task. A stateless map-side deduplication runs first to reduce that shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )


def with_first_seen_markers(
    stream_df: DataFrame, group_cols: list[str], value_col: str
) -> DataFrame:
    """Add a row with ``marker`` set for each distinct non-null ``value_col`` value in a group.

    Streams do not support exact distinct counts, but can count these markers. The state is one
    small entry per value, spread across all partitions, rather than one growing set per group.
    """
    values_df = stream_df.select(*group_cols, value_col).filter(
        F.col(value_col).isNotNull()
    )
    markers_df = deduplicate_stream(values_df, values_df.columns).withColumn(
        "marker", F.lit(True)
    )
    return stream_df.unionByName(markers_df, allowMissingColumns=True)
