"""Intermediate tables in the cluster's shared folder, and Arrow batches as byte arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starloom.session import new_work_dir

# Bytes of text that one vectorised step takes at once; a longer text makes a step of its own.
SLICE_BYTES = 1 << 20


def save(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back, which cuts its lineage.

    A lost executor then costs a re-read of files that all executors share,
    and values are fixed even where a plan would not repeat them exactly.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Cut a batch's binary column into runs of rows of about SLICE_BYTES.

    Yields the rows' slice, their bytes end to end, and each text's bounds in
    them (one more bound than rows).  A null counts as an empty text.
    """
    texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    body = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, "right")) - 1)
        yield slice(at, end), body[bounds[at]:bounds[end]], bounds[at:end + 1] - bounds[at]
        at = end
