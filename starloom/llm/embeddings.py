"""Near-duplicate vectors by sorted projection passes.

Equal vectors of a group are one vector that counts several times, so copies
cost nothing beyond their own row.  Each pass turns every vector into the signs of random projections, sorts the
vectors of a group by these signs, and compares each with its neighbours in
bounded windows.  Similar vectors share most signs, so in some pass they sort
close together; larger groups get more passes, so that the share of missed
pairs doesn't grow with them.  Links from all passes are joined into components.  All links
lie within components, so those are then compared block by block to count
each vector's links exactly; only counts leave a block, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, inf, log, log1p, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import components
from starloom.llm.store import save

SIGNS = 48
WINDOW = 512
LEAST_PASSES = 10
BLOCK = 1024


def unit(rows: pa.Array) -> np.ndarray:
    """Packed float64 vectors of one length, scaled to length 1."""
    x = np.frombuffer(b"".join(rows.to_pylist()), np.float64).reshape(len(rows), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def passes_needed(rows: int, threshold: float, missed: float, partition_rows: float = inf) -> int:
    """Passes after which a pair at ``threshold`` is missed with a chance of at most ``missed``.

    In a group of ``rows`` vectors, about WINDOW share their first
    log2(rows / WINDOW) signs, so a pair that agrees on these meets.  Each
    sign agrees with a chance of 1 - angle / pi.  A window that ends with its
    partition, which holds ``partition_rows``, loses up to half of its pairs.
    """
    signs = log2(max(rows / WINDOW, 1))
    met = (1 - acos(threshold) / pi) ** signs * max(0.5, 1 - WINDOW / partition_rows)
    return max(LEAST_PASSES, ceil(log(missed) / log1p(-met)) if met < 1 else 1)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with their vector as bytes, null where it can't be compared."""
    for batch in batches:
        vectors = [None if v is None or None in v else np.array(v, np.float64) + 0.0 for v in batch.column("vector").to_pylist()]
        good = [v is not None and len(v) and np.isfinite(v).all() and 0 < np.linalg.norm(v) < np.inf for v in vectors]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([v.tobytes() if g else None for v, g in zip(vectors, good)], pa.binary())], ["row", "id", "group", "vector"])


def _keys(passes: int):
    """Number of parts and the sort key of each pass for every vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.frombuffer(v, np.float64) for v in batch.column("vector").to_pylist()]
            keys = np.zeros((len(vectors), passes), np.int64)
            sizes = np.array(list(map(len, vectors)))
            for size in np.unique(sizes):
                same = np.flatnonzero(sizes == size)
                planes = np.random.default_rng(size).standard_normal((size, passes * SIGNS))
                signs = np.stack([vectors[i] for i in same]) @ planes > 0
                keys[same] = signs.reshape(len(same), passes, SIGNS) @ (1 << np.arange(SIGNS - 1, -1, -1, dtype=np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes, pa.int32()), pa.array(keys.tolist(), pa.list_(pa.int64()))],
                                             [*batch.schema.names, "size", "keys"])

    return run


def _neighbours(threshold: float):
    """Links between sorted neighbours: id and the smallest id it hangs together with in the window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, ids, x = None, np.zeros(0, np.int64), None
        for batch in batches:
            place = list(zip(*[batch.column(c).to_pylist() for c in ("pass", "group", "size")]))
            cuts = [i for i in range(1, len(place)) if place[i] != place[i - 1]]
            for a, b in zip([0, *cuts], [*cuts, len(place)]):
                for at in range(a, b, WINDOW):
                    part = batch.slice(at, min(WINDOW, b - at))
                    new_ids, new = np.array(part.column("id").to_pylist(), np.int64), unit(part.column("vector"))
                    if place[a] != before:
                        before, ids, x = place[a], new_ids[:0], new[:0]
                    ids, x = np.concatenate([ids[-WINDOW:], new_ids]), np.vstack([x[-WINDOW:], new])
                    i, j = np.nonzero(new @ x.T >= threshold)
                    i += len(x) - len(new)
                    i, j = i[j < i], j[j < i]
                    if len(i):
                        least = ids.copy()
                        while True:
                            low, old = np.minimum(least[i], least[j]), least.copy()
                            np.minimum.at(least, i, low)
                            np.minimum.at(least, j, low)
                            if (old == least).all():
                                break
                        moved = least < ids
                        yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(least[moved])], ["a", "b"])

    return run


def link_counts(members: DataFrame, threshold: float) -> DataFrame:
    """``id`` and ``n_links`` within components, given ``id``, ``component_id``, ``copies`` and ``vector``.

    A component is dealt into blocks of about BLOCK vectors, and every two
    blocks meet in one group, so no task holds more than two blocks.
    """
    sizes = members.groupBy("component_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    rows = (members.join(sizes, "component_id").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("component_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "copies", "vector"))

    def count(key: tuple, table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        x, own = unit(table.column("vector")), np.array(table.column("own").to_pylist())
        low, high = np.flatnonzero(own == key[1].as_py()), np.flatnonzero(own == key[2].as_py())
        copies = np.array(table.column("copies").to_pylist())
        linked = x[low] @ x[high].T >= threshold
        n = np.zeros(len(x), np.int64)
        if key[1] == key[2]:
            np.fill_diagonal(linked, False)  # copies of the vector itself are added at the end
            n[low] = linked @ copies[low]
        else:
            n[low], n[high] = linked @ copies[high], copies[low] @ linked
        return pa.table({"id": table.column("id"), "n": pa.array(n)})

    return rows.groupBy("component_id", "low", "high").applyInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n_links"))


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label",
                    threshold: float = 0.93, missed: float = 0.001) -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` (smallest id linked, directly or not) and ``kept``.

    Vectors link if their groups are equal and not null, their lengths are
    equal and their cosine, in double precision, is at least ``threshold``.
    Null and zero vectors, and those with null or non-finite parts, link with
    nothing.  A pair is missed only if it sorts over WINDOW places apart in
    every pass and nothing else connects it.  The largest group's size sets
    the number of passes, so that this has a chance of about ``missed`` at
    most, however large the groups are.  Every row is a vector of its own,
    whatever its id: ``component_id`` is the smallest id that isn't null, and one row of
    each component is kept, that of the smallest id (null ids come last).  An empty table stays empty.
    """
    source = vectors.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), F.col(group_col).cast("string").alias("group"),
                            F.col(vector_col).cast("array<double>").alias("vector"))
    packed = source.mapInArrow(_packed, "row long, id long, group string, vector binary")
    same = F.when(F.col("group").isNotNull() & F.col("vector").isNotNull(), F.sha2(F.concat_ws("/", F.hex("group"), F.hex("vector")), 256))
    rows = save(packed.withColumn("same", same), "vectors")
    # The first copy stands for all of them.
    distinct = rows.where("same IS NOT NULL").groupBy("same").agg(F.min("row").alias("row"), F.count(F.lit(1)).alias("copies"))
    distinct = save(distinct, "distinct-vectors")
    nodes = rows.select("row", "group", "vector").join(distinct.select("row"), "row", "left_semi")
    largest, total = nodes.groupBy("group").count().agg(F.max("count"), F.sum("count")).first()
    n = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    passes = passes_needed(largest or 0, threshold, missed, max(1, (total or 0) * LEAST_PASSES / n))
    keyed = save(nodes.withColumnRenamed("row", "id").mapInArrow(_keys(passes), "id long, group string, vector binary, size int, keys array<long>"), "vector-keys")
    order = ["pass", "group", "size", "key", "id"]
    dealt = keyed.select("id", "group", "size", "vector", F.posexplode("keys").alias("pass", "key"))
    links = (dealt.repartitionByRange(n, *order).sortWithinPartitions(*order).drop("key")
             .mapInArrow(_neighbours(threshold), "a long, b long"))
    found = components(links)
    linked = save(found.select("node", "component").unionByName(found.select(F.col("component").alias("node"), "component").distinct()), "vector-components")
    members = (linked.join(keyed.select(F.col("id").alias("node"), "vector"), "node").join(distinct.select(F.col("row").alias("node"), "copies"), "node")
               .select(F.col("node").alias("id"), F.col("component").alias("component_id"), "copies", "vector"))
    counts = link_counts(members, threshold).withColumnRenamed("id", "row")
    classes = (distinct.join(linked.withColumnRenamed("node", "row"), "row", "left").join(counts, "row", "left")
               .select("same", F.coalesce("component", "row").alias("component"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    classes = save(classes, "vector-classes")
    # Among rows of the smallest id, the first one is kept.
    rank = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    placed = rows.select("row", "id", "same").join(classes.select("same", "component", "n_links"), "same", "left")
    placed = save(placed.select("row", "id", F.coalesce("component", "row").alias("component"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")), "placed-vectors")
    first = placed.groupBy("component").agg(F.min(rank).alias("first"))
    return placed.join(first, "component").select(F.col("id").alias(id_col), "n_links", F.col("first.id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept"))
