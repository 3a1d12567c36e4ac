"""Near-duplicate texts by SimHash: fingerprints that differ in few bits are linked.

A fingerprint is embedded as the bit counts of its 22 segments of three bits (the last has one).  Two
fingerprints at most two bits apart have bit counts at most two apart in
Manhattan distance, so some grid point lies within one step of both.  Each
fingerprint visits the grid points within one step; one that meets no other
there has no partner.  The few that do are verified exactly in the same way,
on single bits: fingerprints within two bits share a value one flip away from
both, and at most 65 fingerprints can meet at such a value.  No group of
similar texts, however large, is ever expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starloom.llm.components import components
from starloom.llm.store import save

SEGMENT = 3
CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles, repeats included, as a signed 64-bit value; 0 without words.

    Words are runs of non-space bytes after lower-casing A-Z.  A bit is set
    if it is set in over half of the shingles' XXH64 values (seed 42).  A
    text with fewer words than a shingle counts as one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    hashes = map(partial(xxh64_intdigest, seed=42), map(b" ".join, zip(*[islice(words, i, i + n) for i in range(shingle)])
                                                        if len(words) >= shingle else [words]))
    set_bits = np.zeros(64, np.int64)
    while len(part := np.fromiter(islice(hashes, CHUNK), np.uint64)):
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``id_col`` and ``bits`` (signed 64-bit fingerprint) of every whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], [id_col, "bits"])

    source = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary"))
    return source.mapInArrow(run, f"`{id_col}` long, bits long")


def grid_points() -> Column:
    """The segment bit counts of ``bits``, three bits of a long each, and all points one step away."""
    firsts = sum(1 << i for i in range(0, 64, SEGMENT)) - (1 << 64)  # as a signed value
    counts = "(" + " + ".join(f"(shiftrightunsigned(bits, {i}) & ({firsts}L))" for i in range(SEGMENT)) + ")"
    digit, one = f"(shiftrightunsigned({counts}, {SEGMENT} * s) & 7L)", f"shiftleft(1L, {SEGMENT} * s)"
    steps = (f"transform(sequence(0, {63 // SEGMENT}), s -> array(if({digit} < if(s < {63 // SEGMENT}, {SEGMENT}, 1), {counts} + {one}, {counts}), "
             f"if({digit} > 0, {counts} - {one}, {counts})))")
    return F.expr(f"array_distinct(concat(array({counts}), flatten({steps})))")


def link_fingerprints(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (``bits``, ``hub``) that join all fingerprints at most ``distance`` (0 to 2) bits apart."""
    if distance not in (0, 1, 2):
        raise ValueError("distance must be 0, 1 or 2")
    visits = distinct.select("bits", F.explode(grid_points()).alias("point"))
    met = save(visits.groupBy("point").agg(F.min("bits").alias("low"), F.max("bits").alias("high")).where("low < high").select("point"), "met-points")
    near = save(visits.join(met, "point", "left_semi").select("bits").distinct(), "near-fingerprints")
    flips = F.expr("concat(array(bits), transform(sequence(0, 63), s -> bits ^ shiftleft(1L, s)))")
    meetings = near.select("bits", F.explode(flips).alias("value")).groupBy("value").agg(F.collect_set("bits").alias("met"))
    links = (meetings.where(F.size("met") > 1).select(F.explode("met").alias("bits"), F.array_min("met").alias("hub"), "value")
             .where(F.col("bits") != F.col("hub")))
    if distance == 1:  # one of the two is the value itself
        links = (meetings.where(F.size("met") > 1).where(F.array_contains("met", F.col("value")))
                 .select(F.explode("met").alias("bits"), F.col("value").alias("hub")).where("bits != hub"))
    return links.where(F.bit_count(F.col("bits").bitwiseXOR(F.col("hub"))) <= distance).select("bits", "hub").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id`` (smallest id linked, directly or not).

    Null and wordless texts share fingerprint zero and are linked like any
    other.  Equal fingerprints are one node of the graph, so copies cost
    nothing beyond their own row.  Texts without an id link others as any text does;
    a class without any id has a null ``component_id``.  An empty table gives an empty result;
    other columns of ``docs`` are not read.
    """
    prints = save(fingerprints(docs, id_col, text_col, shingle).withColumn("_row", F.monotonically_increasing_id()), "fingerprints")
    owners = save(prints.groupBy("bits").agg(F.min("_row").alias("owner"), F.min(id_col).alias("least")), "distinct-fingerprints")
    links = link_fingerprints(owners.select("bits"), distance)
    low, high = owners.select("bits", F.col("owner").alias("x")), owners.select(F.col("bits").alias("hub"), F.col("owner").alias("y"))
    classes = components(links.join(low, "bits").join(high, "hub").select("x", "y"))
    named = owners.join(classes, F.col("owner") == F.col("node"), "left").select("bits", "least", F.coalesce("component", "owner").alias("class"))
    named = save(named, "fingerprint-classes")
    smallest = named.groupBy("class").agg(F.min("least").alias("component_id"))
    return (prints.join(named.join(smallest, "class").select("bits", "component_id"), "bits")
            .select(id_col, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))
