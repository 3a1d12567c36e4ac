"""Every listener's subscription level as dated periods, kept up to date day by day.

Stored under ``out``: the moments at which each log date saw a listener's
level, partitioned by a hash of the listener, and the periods as deltas.  An
event in the middle of a known period of the same level changes nothing, so a
run rebuilds the periods of only those listeners for whom it brings news, from
their parts of the moments, and stores these as its delta.  The newest delta of a
listener counts.  Periods hold epoch milliseconds until they are read.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom import storage
from starloom.functions.time import epoch_ms_to_timestamp
from starloom.operators.periods import dated_periods
from starloom.schemas import ddl
from starloom.sources.dated import file_date

# Parts of the stored moments by listener; a run reads those of the listeners it changes.
PARTS = 64
DAY_MS = 86_400_000
PERIODS = ddl("user_id bigint, level string, valid_from bigint, valid_to bigint, is_current boolean")
MOMENTS = ddl("user_id bigint, ts bigint, level string, log_date date, part int")


def _stored(spark: SparkSession, out: str) -> DataFrame:
    """The periods in force, in epoch milliseconds."""
    rows = storage.read_deltas(spark, out, "periods", PERIODS, storage.commits(spark, out))
    newest = F.max("commit").over(Window.partitionBy("user_id"))
    return rows.withColumn("_newest", newest).where(F.col("commit") == F.col("_newest")).select(*PERIODS.names)


def apply_log_dates(log: DataFrame, dates: list[dt.date], out: str) -> None:
    """Bring the history at ``out`` up to date with the staged log rows of some file dates, in one run.

    Late events correct periods already stored.  Applying a date again
    replaces its moments and changes nothing else.
    """
    spark = log.sparkSession
    seen = log.withColumn("log_date", file_date("log_file")).where(F.col("log_date").isin(dates) & F.col("user_id").isNotNull())
    part = F.pmod(F.xxhash64("user_id"), F.lit(PARTS)).cast("int")
    moments = seen.groupBy("log_date", "user_id", "ts").agg(F.min("level").alias("level")).withColumn("part", part)
    (moments.hint("rebalance", "log_date", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("log_date", "part").parquet(f"{out}/moments"))
    known = spark.read.schema(MOMENTS).parquet(f"{out}/moments")
    periods = _stored(spark, out).select("user_id", F.col("level").alias("held"), "valid_from", "valid_to")
    covered = (F.col("ts") >= F.col("valid_from")) & (F.col("ts") < F.coalesce("valid_to", F.lit((1 << 63) - 1)))
    same = known.where(F.col("log_date").isin(dates)).join(periods, "user_id", "left").groupBy("user_id", "part", "ts", "level").agg(
        F.max(F.coalesce(covered & F.col("held").eqNullSafe(F.col("level")), F.lit(False))).alias("same"))
    run = uuid.uuid4().hex
    same.where(~F.col("same")).select("user_id", "part").distinct().write.parquet(f"{out}/changed/run={run}")
    changed = spark.read.parquet(f"{out}/changed/run={run}")
    parts = [r.part for r in changed.select("part").distinct().collect()]
    if not parts:
        return
    touched = known.where(F.col("part").isin(parts)).join(changed.select("user_id"), "user_id", "left_semi")
    commit = max((n for n, _ in storage.commits(spark, out)), default=0) + 1
    rebuilt = dated_periods(touched, "user_id", "ts", "level", F.expr(f"ts div {DAY_MS}L"))
    storage.write_deltas(rebuilt.withColumn("commit", F.lit(commit)), out, "periods", run)
    storage.mark_commit(spark, out, commit, {"run": run, "dates": [d.isoformat() for d in dates]})


def read_history(spark: SparkSession, out: str) -> DataFrame:
    """Every listener's periods; ``valid_to`` is where the next begins, null for the current one."""
    return _stored(spark, out).select("user_id", "level", epoch_ms_to_timestamp("valid_from").alias("valid_from"),
                                      epoch_ms_to_timestamp("valid_to").alias("valid_to"), "is_current")
