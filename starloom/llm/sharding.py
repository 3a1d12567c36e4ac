"""Shards of nearly equal size, on fixed virtual slots.

A record's id decides its virtual slot for good; a stored map says which
shard holds each slot.  New data or another number of shards change the map,
never the slots: an edit takes slots off shards above their fair share and
gives them to the emptiest, and is stored as the map's next version.  Only
the records of those slots move.

The driver sees one figure per slot, whatever the size of the corpus.  A slot
that outweighs half a shard, because its records share an id or have none, is
dealt in parts.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.store import save
from starloom.operators.keys import sequence_numbers
from starloom.storage import exists

SLOTS = 16_384
# Parts of a slot that outweighs half a shard.
PARTS = 64
# Text bytes that one file of a shard should hold.
FILE_BYTES = 256 << 20


def _records(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id, size, text checksum and slot of every row; ``row_key`` tells rows apart."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(id_col, (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.pmod(F.xxhash64(id_col), F.lit(SLOTS)).cast("int").alias("virtual_slot"),
                       F.monotonically_increasing_id().alias("row_key"))


def _part(parts: int | Column) -> Column:
    return F.pmod(F.xxhash64("row_key"), parts).cast("int")


def slot_sizes(records: DataFrame, shards: int, split: set[int]) -> dict[int, list[int]]:
    """Bytes of every slot, in ``PARTS`` parts for slots in ``split`` and those that outweigh half a shard."""
    rows = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).collect()
    total = sum(r.bytes for r in rows)
    sizes = {slot: [0] for slot in range(SLOTS)} | {r.virtual_slot: [r.bytes] for r in rows}
    heavy = {r.virtual_slot for r in rows if r.n > 1 and 2 * shards * r.bytes > total} | split
    sizes |= {slot: [0] * PARTS for slot in heavy}
    if heavy:
        parts = records.where(F.col("virtual_slot").isin(*heavy)).groupBy("virtual_slot", _part(F.lit(PARTS)).alias("part"))
        for r in parts.agg(F.sum("size").alias("bytes")).collect():
            sizes[r.virtual_slot][r.part] = r.bytes
    return sizes


def edit(sizes: dict[int, list[int]], shards: int, current: dict[int, list[int]]) -> dict[int, list[int]]:
    """The shards of every slot's parts, changing ``current`` only where a shard is gone or holds more than its share."""
    items = [(max(1, size), slot, i) for slot, parts in sizes.items() for i, size in enumerate(parts)]
    fair = sum(size for size, _, _ in items) / shards
    chosen = {slot: [-1] * len(parts) for slot, parts in sizes.items()}
    load, free = [0] * shards, []
    for size, slot, i in items:
        old = current.get(slot, [-1])
        shard = old[i % len(old)]
        if 0 <= shard < shards:
            chosen[slot][i] = shard
            load[shard] += size
        else:
            free.append((size, slot, i))
    for size, slot, i in sorted(items, reverse=True):
        shard = chosen[slot][i]
        if shard >= 0 and load[shard] - size >= fair:
            load[shard] -= size
            free.append((size, slot, i))
    emptiest = [(held, shard) for shard, held in enumerate(load)]
    heapq.heapify(emptiest)
    for size, slot, i in sorted(free, reverse=True):
        held, shard = emptiest[0]
        chosen[slot][i] = shard
        heapq.heapreplace(emptiest, (held + size, shard))
    return chosen


def read_map(spark: SparkSession, path: str, version: int | None = None) -> tuple[int, dict[int, list[int]]]:
    """A stored map, the latest by default, and its version; version 0 is empty."""
    if not exists(spark, path):
        return 0, {}
    rows = spark.read.parquet(path)
    version = version or rows.agg(F.max("version")).first()[0]
    return version, {r.virtual_slot: r.shards for r in rows.where(F.col("version") == version).collect()}


def rebalance(records: DataFrame, shards: int, path: str) -> DataFrame:
    """Fit the map stored at ``path`` to the records and the number of shards; returns its newest version."""
    spark = records.sparkSession
    version, current = read_map(spark, path)
    split = {slot for slot, held in current.items() if len(held) > 1}
    wanted = edit(slot_sizes(records, shards, split), shards, current)
    slots = spark.createDataFrame(sorted(wanted.items()), "virtual_slot int, shards array<int>")
    if wanted != current:
        slots.coalesce(1).write.parquet(f"{path}/version={version + 1}")
    return slots


def _locate(records: DataFrame, slots: DataFrame) -> DataFrame:
    """Add ``shard``.  The map has one row for each of the ``SLOTS`` slots, so it may be broadcast."""
    return records.join(F.broadcast(slots), "virtual_slot").withColumn("shard", F.get("shards", _part(F.size("shards")))).drop("shards")


def assign(docs: DataFrame, shards: int, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where every row belongs: ``id_col``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard`` and ``place``.

    Sizes are the texts' UTF-8 bytes and one more, so null and empty texts
    count as one byte.  ``place`` numbers a shard's rows from 0 without gaps.
    Rows of one id, or with none, stay together unless they outweigh half a
    shard.  The map at ``path`` is made or edited first.  An empty table
    gives an empty result; other columns aren't read.
    """
    records = save(_records(docs, id_col, text_col), "records")
    located = _locate(records, rebalance(records, shards, path))
    # Rows of one input partition are a block; no task numbers more than that.
    numbered = sequence_numbers(located, "place", [F.col("row_key")], [F.shiftright("row_key", 33)], start=0, within=["shard"])
    return numbered.drop("row_key")


def write_shards(docs: DataFrame, shards: int, path: str, out: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write whole rows to ``out``, one folder ``shard=N`` for each shard, by the map at ``path``, made or edited first.

    Each shard gets as many files as its bytes need.  A column ``shard`` of
    ``docs`` is replaced.
    """
    records = _records(docs, id_col, text_col)
    slots = rebalance(records, shards, path)
    files = max(1, (records.agg(F.sum("size")).first()[0] or 0) // shards // FILE_BYTES)
    own = [F.col(c) for c in docs.columns if c != "shard"]
    row = docs.select(F.struct(*own).alias("row"), F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    keyed = row.select("row", F.pmod(F.xxhash64("_id"), F.lit(SLOTS)).cast("int").alias("virtual_slot"), F.monotonically_increasing_id().alias("row_key"))
    located = _locate(keyed, slots).withColumn("file", F.pmod(F.xxhash64("row_key", F.lit(1)), F.lit(files)))
    located.repartition(shards * files, "shard", "file").select("row.*", "shard").write.partitionBy("shard").parquet(out)
