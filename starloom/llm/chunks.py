"""Texts in chunks: few large rows that numpy works through, kept where joins don't move them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import new_work_dir


def write_chunks(docs: DataFrame, id_col: str, text_col: str, chunk_bytes: int, in_order: bool = False) -> DataFrame:
    """Documents as chunks of about ``chunk_bytes``: first key, size, keys, text bounds, bytes end to end, other columns.

    Every row gets a key of its own, written with the chunk, so ids may be
    null or repeated; they stay among the other columns.  With ``in_order``,
    keys follow the ids: null ids come last, and rows of one id follow their
    texts' hashes.

    The table is bucketed by chunk, so that later joins with it move only
    the other side, never the texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[int] = []
        texts: list[bytes] = []
        rows: list[pa.Array] = []
        size = 0

        def chunk() -> pa.RecordBatch:
            bounds = np.cumsum([0, *map(len, texts)], dtype=np.int64)
            others = pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), pa.concat_arrays(rows))
            return pa.RecordBatch.from_arrays([pa.array([keys[0]]), pa.array([int(bounds[-1])]), pa.array([np.array(keys, np.int64).tobytes()]),
                                               pa.array([bounds.tobytes()]), pa.array([b"".join(texts)]), others],
                                              ["chunk", "size", "keys", "bounds", "body", "rows"])

        for batch in batches:
            for i, (key, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1))):
                keys.append(key)
                texts.append(text.as_py() or b"")
                rows.append(batch.column(2).slice(i, 1))
                size += len(texts[-1])
                if size >= chunk_bytes:
                    yield chunk()
                    keys, texts, rows, size = [], [], [], 0
        if keys:
            yield chunk()

    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.col(text_col).cast("binary").alias("text"), F.struct(*[c for c in docs.columns if c != text_col]).alias("row"))
    schema = T.StructType.fromDDL("chunk long, size long, keys binary, bounds binary, body binary")
    schema = schema.add("rows", T.ArrayType(source.schema["row"].dataType))
    if in_order:
        order = [F.col("row")[id_col].cast("long").asc_nulls_last(), F.xxhash64("text")]
        source = source.repartitionByRange(n, *order).sortWithinPartitions(*order)
    source = source.select(F.monotonically_increasing_id().alias("key"), "text", "row")
    name = f"text_chunks_{uuid.uuid4().hex}"
    (source.mapInArrow(run, schema).write.format("parquet").bucketBy(n, "chunk").option("compression", "zstd")
     .option("path", new_work_dir(spark, "text-chunks")).saveAsTable(name))
    return spark.table(name)
