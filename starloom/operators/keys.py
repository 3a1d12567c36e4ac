"""Surrogate keys and sequence numbers without a single-partition sort.

A global ``row_number()`` moves every row into one task, and
``monotonically_increasing_id()`` depends on how the data happens to be
partitioned.  ``sequence_numbers`` instead cuts the rows into blocks that
are contiguous in the wanted order (for example one file, or one second),
counts each block, turns the counts into running offsets over the small
table of blocks, and numbers rows within each block.  The result equals a
global ``row_number()`` under the same total order, so it is reproducible,
and no task ever holds more than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per block when a block is cut from a running position such as a line number.
BLOCK_ROWS = 1_000_000
# Fewest blocks when rows have no natural order (keys then only need to be distinct);
# with more shuffle partitions there are four blocks for each.
HASH_BLOCKS = 1024


def sequence_numbers(df: DataFrame, name: str, order: list[Column], block: list[Column], start: int = 1,
                     within: list[str] | None = None, coarse: Column | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order``.

    ``block`` must be a coarsening of ``order``: every row of an earlier
    block sorts before every row of a later one, and blocks sort by their
    own values ascending.  ``order`` must be total for stable numbers.
    With ``within``, numbering restarts at ``start`` for each value of those
    columns (which must be constant inside a block).  If there may be very
    many blocks, ``coarse`` gathers neighbouring ones (the day of a second, say): totals then run
    within each gathering first and across them after, so no task sees every block.
    """
    within = within or []
    block_cols = [f"_blk{i}" for i in range(len(block))]
    with_block = df.select("*", *[b.alias(n) for b, n in zip(block, block_cols)], (F.lit(0) if coarse is None else coarse).alias("_coarse"))
    counts = with_block.groupBy(*within, "_coarse", *block_cols).agg(F.count(F.lit(1)).alias("_n"))
    # One row per block: these windows see only the block table, never the data.
    def running(rows: DataFrame, groups: list[str], order: list[str], name: str) -> DataFrame:
        before = Window.partitionBy(*groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumn(name, F.coalesce(F.sum("_n").over(before), F.lit(0)))

    offsets = running(counts, [*within, "_coarse"], block_cols, "_base")
    if coarse is not None:
        sums = counts.groupBy(*within, "_coarse").agg(F.sum("_n").alias("_n"))
        offsets = offsets.join(running(sums, within, ["_coarse"], "_earlier").drop("_n"), [*within, "_coarse"]).withColumn("_base", F.col("_base") + F.col("_earlier"))
    offsets = offsets.select(*within, *block_cols, (F.col("_base") + F.lit(start - 1)).alias("_base"))
    inside = Window.partitionBy(*within, *block_cols).orderBy(*order)
    return (
        with_block.join(offsets, [*within, *block_cols])
        .withColumn(name, (F.col("_base") + F.row_number().over(inside)).cast("long"))
        .drop("_base", "_coarse", *block_cols)
    )


def assign_surrogate_keys(new_rows: DataFrame, name: str, natural_key: list[str], after: int = 0) -> DataFrame:
    """Give each new row a distinct integer key above ``after`` (the stored maximum).

    Keys follow hash blocks of the natural key, then the key itself, so they
    are reproducible; stored rows keep theirs because only new rows come here.
    """
    cols = [F.col(c) for c in natural_key]
    partitions = int(new_rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = [F.pmod(F.xxhash64(*cols), F.lit(max(HASH_BLOCKS, 4 * partitions)))]
    return sequence_numbers(new_rows, name, [c.asc_nulls_first() for c in cols], block, start=after + 1)


def line_blocks(file_col: str, line_col: str, rows: int = BLOCK_ROWS) -> list[Column]:
    """Blocks of consecutive lines within a file, for numbering in (file, line) order."""
    return [F.col(file_col), F.floor(F.col(line_col) / F.lit(rows))]
