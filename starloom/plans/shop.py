"""The shop star: three monthly CSV feeds loaded incrementally behind gates.

Feeds are typed (failing on untypable numbers), rows missing a user id or a
price are removed, and each row becomes an activity tuple (event second,
event type, category code, brand, price, user, session).  Blank codes and
brands become ``Unknown``; purchase feeds have no event type or session and
get ``NA`` and ``None``.  Dimensions: one product member per category code,
one brand member per brand text, one time row per second.  The fact holds
the distinct tuples with category and brand resolved to dimension keys.

A monthly load stages one batch, stops if any feed kept no row, grows the
dimensions (stored keys never change, new members get larger keys), stops
if the per-feed distinct tuples do not add up to the batch's distinct
tuples, and only then appends the batch's facts.  A committed batch is
skipped when run again.
"""

from __future__ import annotations

import datetime as dt
import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import storage
from starloom.functions.text import UNKNOWN, blank_to_unknown, split_category
from starloom.functions.time import calendar_parts, is_weekday, parse_utc_text, time_key
from starloom.operators.filters import delete_incomplete
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.loads import replace_partitions
from starloom.operators.quality import CheckFailed, check_not_empty, gate
from starloom.operators.ranking import top_k
from starloom.schemas import spec
from starloom.session import new_work_dir
from starloom.sources.landed import read_shop_feeds
from starloom.sources.staging import stage_shop_feeds

FEEDS = ("multi", "electronics", "jewelry")
PURCHASE_FEEDS = ("electronics", "jewelry")
BOUGHT = ("purchase", "NA")
TUPLE = ["ts", "event_type", "category_code", "brand_name", "price", "user_id", "user_session"]

# Month batch named in a feed file such as multi_category/2024-Feb-c000.csv.
BATCH_PATTERN = r"([^/]+)-c\d+\.[^./]+$"


def batch_id(source_file: str = "source_file"):
    return F.regexp_extract(F.col(source_file), BATCH_PATTERN, 1)


def staged(feeds: dict[str, DataFrame]) -> DataFrame:
    """Typed rows of the three feeds with their month batch."""
    return stage_shop_feeds(feeds).withColumn("batch_id", batch_id())


def cleaned(staged_rows: DataFrame) -> DataFrame:
    """Rows that have both a user id and a price."""
    return delete_incomplete(staged_rows, ["user_id", "price"])


def cleanup_report(staged_rows: DataFrame) -> DataFrame:
    """Staged and kept rows per feed and month batch."""
    kept = F.col("user_id").isNotNull() & F.col("price").isNotNull()
    return staged_rows.groupBy("feed", "batch_id").agg(
        F.count(F.lit(1)).alias("staged_rows"), F.count_if(kept).alias("kept_rows"))


def category_split(codes: DataFrame) -> DataFrame:
    """Distinct category codes (blank as Unknown) with their three levels."""
    distinct = codes.select(blank_to_unknown("category_code").alias("category_code")).distinct()
    return distinct.select("category_code", *split_category("category_code"))


def activity_tuples(rows: DataFrame) -> DataFrame:
    """Each cleaned row as an activity tuple, keeping feed and batch."""
    purchase = F.col("feed").isin(*PURCHASE_FEEDS)
    return rows.select(
        time_key(parse_utc_text("event_time")).alias("ts"),
        F.when(purchase, F.lit("NA")).otherwise(F.col("event_type")).alias("event_type"),
        blank_to_unknown("category_code").alias("category_code"),
        blank_to_unknown("brand").alias("brand_name"),
        "price",
        "user_id",
        F.when(purchase, F.lit("None")).otherwise(F.col("user_session")).alias("user_session"),
        "feed",
        "batch_id",
    )


def _with_unknown(values: DataFrame, col: str) -> DataFrame:
    spark = values.sparkSession
    seed = spark.createDataFrame([(UNKNOWN,)], T.StructType([T.StructField(col, T.StringType())]))
    return values.unionByName(seed).distinct()


def new_products(rows: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Product members for codes not stored yet (Unknown included), keyed above the stored maximum."""
    codes = _with_unknown(rows.select(blank_to_unknown("category_code").alias("category_code")), "category_code")
    after = 0
    if stored is not None:
        codes = codes.join(stored.select("category_code"), "category_code", "left_anti")
        after = stored.agg(F.coalesce(F.max("product_id"), F.lit(0))).first()[0]
    keyed = assign_surrogate_keys(codes, "product_id", ["category_code"], after)
    return keyed.select("product_id", "category_code", *split_category("category_code"))


def new_brands(rows: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Brand members for brand texts not stored yet (Unknown included), keyed above the stored maximum."""
    brands = _with_unknown(rows.select(blank_to_unknown("brand").alias("brand_name")), "brand_name")
    after = 0
    if stored is not None:
        brands = brands.join(stored.select("brand_name"), "brand_name", "left_anti")
        after = stored.agg(F.coalesce(F.max("brand_id"), F.lit(0))).first()[0]
    return assign_surrogate_keys(brands, "brand_id", ["brand_name"], after).select("brand_id", "brand_name")


def new_seconds(rows: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Time rows for event seconds not stored yet."""
    seconds = rows.select(parse_utc_text("event_time").alias("ts")).distinct()
    timed = seconds.select(time_key("ts").alias("ts1"), "ts")
    if stored is not None:
        timed = timed.join(stored.select("ts1"), "ts1", "left_anti")
    parts = calendar_parts("ts", ("minutes", "hour", "day", "week", "month", "quarter", "year"))
    return timed.select("ts1", "ts", *parts[:4], is_weekday("ts").alias("is_weekday"), *parts[4:])


def resolve(tuples: DataFrame, products: DataFrame, brands: DataFrame) -> DataFrame:
    """Tuples with category code and brand swapped for member keys; unresolved tuples drop out.

    Both dimensions are vocabulary-sized.  Adaptive execution measures each
    side after its shuffle and broadcasts it only below the broadcast
    threshold, falling back to a sort-merge join above it.
    """
    p = products.select("product_id", "category_code")
    b = brands.select("brand_id", "brand_name")
    return tuples.join(p, "category_code").join(b, "brand_name")


def activity_fact(rows: DataFrame, products: DataFrame, brands: DataFrame, after: int = 0) -> DataFrame:
    """Distinct activity tuples across feeds, resolved, with a distinct f_id each."""
    distinct = resolve(activity_tuples(rows).select(*TUPLE).distinct(), products, brands)
    return assign_surrogate_keys(distinct, "f_id", TUPLE, after).select("f_id", "ts", "event_type", "product_id", "brand_id", "category_code", "brand_name",
        "price", "user_id", "user_session")


def not_empty_checks(rows: DataFrame) -> DataFrame:
    """Per month batch and feed, rows kept after cleanup (0 for a missing feed)."""
    batches = rows.select("batch_id").distinct()
    grid = batches.select("batch_id", F.explode(F.array(*[F.lit(f) for f in FEEDS])).alias("feed"))
    kept = cleaned(rows).groupBy("batch_id", "feed").agg(F.count(F.lit(1)).alias("n"))
    counts = grid.join(kept, ["batch_id", "feed"], "left").select(
        F.concat_ws("/", "feed", "batch_id").alias("subject"), F.coalesce("n", F.lit(0)).alias("observed"))
    return check_not_empty(counts, "subject", "observed")


def batch_not_empty(rows: DataFrame, batch: str) -> DataFrame:
    """One batch's not-empty checks, one per feed, including feeds with no row at all."""
    spark = rows.sparkSession
    grid = spark.createDataFrame([(batch, f) for f in FEEDS], "batch_id string, feed string")
    kept = cleaned(rows).groupBy("batch_id", "feed").agg(F.count(F.lit(1)).alias("n"))
    counts = grid.join(kept, ["batch_id", "feed"], "left").select(
        F.concat_ws("/", "feed", "batch_id").alias("subject"), F.coalesce("n", F.lit(0)).alias("observed"))
    return check_not_empty(counts, "subject", "observed")


def reconciliation(rows: DataFrame, products: DataFrame, brands: DataFrame) -> DataFrame:
    """Per batch: the per-feed distinct tuple counts summed, against the batch's resolved distinct tuples."""
    tuples = activity_tuples(cleaned(rows))
    per_feed = (tuples.select("batch_id", "feed", *TUPLE).distinct()
                .groupBy("batch_id").agg(F.count(F.lit(1)).alias("feed_sum")))
    batch = resolve(tuples.select("batch_id", *TUPLE).distinct(), products, brands)
    fact_rows = batch.groupBy("batch_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    return (per_feed.join(fact_rows, "batch_id", "left")
            .select("batch_id", "feed_sum", F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"))
            .withColumn("passed", F.col("feed_sum") == F.col("fact_rows")))


def build_shop_star(rows: DataFrame) -> dict[str, DataFrame]:
    """The whole star over all cleaned rows at once."""
    kept = cleaned(rows)
    products = new_products(kept)
    brands = new_brands(kept)
    return {"dim_product": products, "dim_brand": brands, "dim_time": new_seconds(kept),
            "fact": activity_fact(kept, products, brands)}


# --- reports ---------------------------------------------------------------------


#
# Reports take activity tuples, repeats across feeds already merged.  These carry
# category code and brand themselves, so no dimension is joined.


def distinct_activity(rows: DataFrame) -> DataFrame:
    """The distinct activity tuples of staged rows, as the fact holds them, before keys are resolved."""
    return activity_tuples(cleaned(rows)).select(*TUPLE).distinct()


def top_brands(activity: DataFrame, k: int = 5) -> DataFrame:
    """Brands with the most bought rows, leaving out Unknown."""
    bought = activity.where(F.col("event_type").isin(*BOUGHT) & (F.col("brand_name") != F.lit(UNKNOWN)))
    return top_k(bought.groupBy("brand_name").agg(F.count(F.lit(1)).alias("bought")), "bought", k, ["brand_name"])


def viewed_never_bought(activity: DataFrame, k: int = 10) -> DataFrame:
    """Most-viewed category codes that have no bought row."""
    per = activity.groupBy("category_code").agg(
        F.count_if(F.col("event_type") == F.lit("view")).alias("views"),
        F.count_if(F.col("event_type").isin(*BOUGHT)).alias("bought"))
    kept = per.where((F.col("views") > 0) & (F.col("bought") == 0))
    return top_k(kept.select("category_code", "views"), "views", k, ["category_code"])


def top_viewed_products(activity: DataFrame, year: int = 2024, month: int = 1, k: int = 5) -> DataFrame:
    """Category codes with the most views in one month, a range of the time key yyyyMMddHHmmss."""
    lo = (year * 100 + month) * 100_000_000
    views = activity.where((F.col("event_type") == F.lit("view")) & (F.col("ts") >= F.lit(lo))
                           & (F.col("ts") < F.lit(lo + 100_000_000)))
    return top_k(views.groupBy("category_code").agg(F.count(F.lit(1)).alias("views")), "views", k, ["category_code"])


def conversion_funnel(activity: DataFrame) -> DataFrame:
    """Per month and category code: rows viewed, carted and bought, to see where shoppers drop off."""
    year = (F.col("ts") / F.lit(10_000_000_000)).cast("int").alias("year")
    month = F.pmod((F.col("ts") / F.lit(100_000_000)).cast("long"), F.lit(100)).cast("int").alias("month")
    return activity.groupBy(year, month, "category_code").agg(
        F.count_if(F.col("event_type") == F.lit("view")).alias("views"),
        F.count_if(F.col("event_type") == F.lit("cart")).alias("carts"),
        F.count_if(F.col("event_type").isin(*BOUGHT)).alias("purchases"))


def abandoned_carts(behavior: DataFrame) -> DataFrame:
    """Products put into the cart but never bought in the same session, for reminders.

    Takes staged rows of the behaviour feed.  Shopper and price are those of
    the latest carting (then the highest price, then the smallest user).  A
    purchase without user or price counts too.  One pass: a session's rows
    for a product shrink to one before they are shuffled.
    """
    complete = F.col("user_id").isNotNull() & F.col("price").isNotNull()
    carted = F.when((F.col("event_type") == F.lit("cart")) & complete,
                    F.struct(parse_utc_text("event_time").alias("at"), "price", (-F.col("user_id")).alias("minus_user")))
    per = (behavior.where(F.col("user_session") != F.lit("")).groupBy("user_session", "product_id")
           .agg(F.max(carted).alias("last"), F.count_if(F.col("event_type") == F.lit("purchase")).alias("bought")))
    return per.where(F.col("last").isNotNull() & (F.col("bought") == 0)).select(
        "user_session", "product_id", (-F.col("last.minus_user")).cast("decimal(25,0)").alias("user_id"),
        F.col("last.at").alias("last_carted"), F.col("last.price").alias("price"))


def bought_together(purchases: DataFrame) -> DataFrame:
    """Pairs of products in the same order, with the number of orders that hold both and each.

    Takes staged rows of the purchase feeds, whether or not user and price are known.
    """
    held = purchases.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select("feed", "order_id", "product_id").distinct()
    orders = held.groupBy("feed", "product_id").agg(F.count(F.lit(1)).alias("n"))
    one = held.withColumnRenamed("product_id", "product_a")
    pairs = (one.join(held.withColumnRenamed("product_id", "product_b"), ["feed", "order_id"]).where(F.col("product_a") < F.col("product_b"))
             .groupBy("feed", "product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))
    for side in "ab":
        pairs = pairs.join(orders.select("feed", F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")), ["feed", f"product_{side}"])
    return pairs.select("feed", "product_a", "product_b", "orders", "orders_a", "orders_b")


# --- daily revenue, kept up to date --------------------------------------------------


REVENUE = "brand_name string, bought bigint, buyers bigint, revenue decimal(20,2), day date"


def refresh_revenue(rows: DataFrame, batch: str, out: str) -> None:
    """Apply one month batch of staged rows to the stored revenue per day and brand at ``out``.

    The batch's bought tuples replace those of its last delivery, then just the
    days that either touches are summed anew over all batches; other days'
    files stay as they are.  Applying a batch again changes nothing.
    """
    spark = rows.sparkSession
    day = F.to_date((F.col("ts") / 1_000_000).cast("long").cast("string"), "yyyyMMdd")
    bought = distinct_activity(rows.where(F.col("batch_id") == F.lit(batch))).where(F.col("event_type").isin(*BOUGHT))
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in bought.schema)}, batch string, day date"
    folder = f"{out}/bought/batch={batch}"
    read_days = lambda: {r.day for r in spark.read.schema(schema).parquet(f"{out}/bought").where(F.col("batch") == F.lit(batch)).select("day").distinct().collect()}
    before = read_days() if storage.exists(spark, folder) else set()
    bought.withColumn("day", day).hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(folder)
    stored = spark.read.schema(schema).parquet(f"{out}/bought")
    days = before | read_days()
    touched = stored.where(F.col("day").isin(days))
    per_user = (touched.select("day", *TUPLE).distinct()
                .groupBy("day", "brand_name", "user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("paid")))
    summary = per_user.groupBy("day", "brand_name").agg(
        F.sum("n").alias("bought"), F.count("user_id").alias("buyers"), F.sum("paid").cast("decimal(20,2)").alias("revenue"))
    replace_partitions(summary, f"{out}/revenue", ["day"], [(d,) for d in days])


def read_revenue(spark: SparkSession, out: str) -> DataFrame:
    """The stored revenue per day and brand."""
    return spark.read.schema(REVENUE).parquet(f"{out}/revenue").select("day", "brand_name", "bought", "buyers", "revenue")


# --- incremental monthly load -------------------------------------------------------
#
# Stored layout under ``out``: each dimension is a folder of per-batch deltas
# (``dim_brand/batch=2024-Jan``), in force once ``_dims/<batch>`` exists; the
# fact is partitioned by batch then event date and in force once
# ``_batches/<batch>`` exists.  Dimensions only grow, so a member's key is
# fixed by the batch that added it.

DIM_NAMES = ("dim_product", "dim_brand", "dim_time")


def _marked(spark: SparkSession, out: str, kind: str) -> list[str]:
    return [p.rsplit("/", 1)[-1] for p in storage.list_files(spark, f"{out}/{kind}")]


def read_dimension(spark: SparkSession, out: str, name: str, with_batch: bool = False) -> DataFrame:
    """A dimension as committed: the union of its committed batch deltas."""
    schema = spec("shop", name).schema
    done = _marked(spark, out, "_dims")
    full = T.StructType(schema.fields + [T.StructField("batch", T.StringType())])
    if not done or not storage.exists(spark, f"{out}/{name}"):
        return spark.createDataFrame([], full if with_batch else schema)
    rows = spark.read.schema(full).parquet(f"{out}/{name}").where(F.col("batch").isin(done))
    return rows if with_batch else rows.drop("batch")


FACT_STORED = T.StructType(spec("shop", "fact_shopping_activity").schema.fields
                           + [T.StructField("batch_id", T.StringType()), T.StructField("event_date", T.DateType())])


def read_fact(spark: SparkSession, out: str) -> DataFrame:
    done = _marked(spark, out, "_batches")
    if not done:
        return spark.createDataFrame([], FACT_STORED)
    return spark.read.schema(FACT_STORED).parquet(f"{out}/fact").where(F.col("batch_id").isin(done))


def batch_order(batches: list[str]) -> list[str]:
    """Month batches such as 2024-Feb in calendar order."""
    def key(b: str):
        try:
            return (0, dt.datetime.strptime(b, "%Y-%b"))
        except ValueError:
            return (1, b)
    return sorted(batches, key=key)


def _write_delta(df: DataFrame, path: str, label: str, column: str = "batch") -> None:
    (df.withColumn(column, F.lit(label)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(column).parquet(path))


def stage_batches(feeds: dict[str, DataFrame], batches: list[str], path: str) -> dict[str, str]:
    """Type the feeds once and store each batch's rows in a folder of its own under ``path``; the folders by batch."""
    rows = staged(feeds).where(F.col("batch_id").isin(batches))
    # Folders are numbered, since a folder name can't hold every batch name.
    place = F.array_position(F.array(*[F.lit(b) for b in batches]), F.col("batch_id")).cast("int").alias("place")
    rows.select("*", place).write.mode("overwrite").partitionBy("place").parquet(path)
    return {b: f"{path}/place={n}" for n, b in enumerate(batches, 1)}


def run_shop_monthly_load(spark: SparkSession, feeds: dict[str, DataFrame], batch: str, out: str,
                          folders: dict[str, str] | None = None, archive: str | None = None, staging: str | None = None) -> DataFrame:
    """Load one month batch into the star at ``out``; return its fact rows with code and brand.

    Raises ``CheckFailed`` (and loads no fact rows) if a feed kept no row or
    the reconciliation counts differ.  A batch already committed is not
    loaded again.  With ``archive``, the batch's files in ``folders`` (one per
    feed) are then copied to ``archive/<feed>``, under their own paths, unless they are there.
    ``staging`` names the batch's folder if ``stage_batches`` has stored its rows already.
    """
    if batch not in _marked(spark, out, "_batches"):
        # The batch's typed rows become a staging table; later steps read it, not the feeds.
        if staging is None:
            staging = f"{out}/staging/batch={batch}"
            staged(feeds).where(F.col("batch_id") == F.lit(batch)).write.mode("overwrite").parquet(staging)
        rows = spark.read.parquet(staging)
        gate(batch_not_empty(rows, batch))
        kept = cleaned(rows)
        stored = {n: read_dimension(spark, out, n) for n in DIM_NAMES}
        delta = {
            "dim_product": new_products(kept, stored["dim_product"]),
            "dim_brand": new_brands(kept, stored["dim_brand"]),
            "dim_time": new_seconds(kept, stored["dim_time"]),
        }
        # A corrected feed after a failed reconciliation adds to the members that the first try stored;
        # without a marker, what lies in the batch's folders never counted.
        mode = "append" if batch in _marked(spark, out, "_dims") else "overwrite"
        for n, d in delta.items():
            d.write.mode(mode).parquet(f"{out}/{n}/batch={batch}")
        storage.write_text(spark, f"{out}/_dims/{batch}", json.dumps({"batch": batch}))
        products = read_dimension(spark, out, "dim_product")
        brands = read_dimension(spark, out, "dim_brand")
        checks = reconciliation(rows, products, brands).collect()
        failed = [r for r in checks if not r["passed"]]
        if failed:
            raise CheckFailed([{"check": "reconciliation", "subject": r["batch_id"],
                                "observed": f"{r['feed_sum']} feed tuples against {r['fact_rows']} fact tuples"}
                               for r in failed])
        after = read_fact(spark, out).agg(F.coalesce(F.max("f_id"), F.lit(0))).first()[0]
        fact = activity_fact(kept, products, brands, after).drop("category_code", "brand_name")
        day = F.to_date((F.col("ts") / 1_000_000).cast("long").cast("string"), "yyyyMMdd")
        # A day's rows meet before they are written; else every task would add a file to every day.
        (fact.withColumn("batch_id", F.lit(batch)).withColumn("event_date", day).hint("rebalance", "event_date")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id", "event_date").parquet(f"{out}/fact"))
        _record_loaded_files(rows, out, batch)
        storage.write_text(spark, f"{out}/_batches/{batch}", json.dumps({"batch": batch}))
    if archive:
        loaded = spark.read.parquet(f"{out}/loaded_files/batch={batch}").collect()  # one row per file
        for feed, folder in (folders or {}).items():
            names = {r.source_file for r in loaded if r.feed == feed}
            storage.copy_files(spark, folder, names - storage.relative_files(spark, f"{archive}/{feed}"), f"{archive}/{feed}")
    fact = read_fact(spark, out).where(F.col("batch_id") == F.lit(batch))
    products = read_dimension(spark, out, "dim_product").select("product_id", "category_code")
    brands = read_dimension(spark, out, "dim_brand").select("brand_id", "brand_name")
    return fact.join(products, "product_id").join(brands, "brand_id").select(*TUPLE, "batch_id")


def _record_loaded_files(rows: DataFrame, out: str, batch: str) -> None:
    """List the source files a batch loaded, with their full paths, under ``loaded_files``."""
    _write_delta(rows.select("feed", "source_file").distinct(), f"{out}/loaded_files", batch)


def run_shop_all_batches(spark: SparkSession, feeds: dict[str, DataFrame], out: str) -> list[tuple[str, str]]:
    """Load every month batch in calendar order; a failing batch is reported and skipped.

    The feeds are read and typed once for all batches that are not loaded yet.
    """
    files = reduce(DataFrame.unionByName, [f.select("source_file").distinct() for f in feeds.values()])
    batches = batch_order([r[0] for r in files.select(batch_id().alias("b")).distinct().collect()])
    done = _marked(spark, out, "_batches")
    pending = [b for b in batches if b not in done]
    staging = stage_batches(feeds, pending, new_work_dir(spark, "shop-staging")) if pending else {}
    results = []
    for b in batches:
        try:
            run_shop_monthly_load(spark, feeds, b, out, staging=staging.get(b))
            results.append((b, "loaded"))
        except CheckFailed as exc:
            results.append((b, f"failed: {exc}"))
    return results


def brand_history(spark: SparkSession, out: str) -> DataFrame:
    """Every stored brand with its key and the batch that added it."""
    return read_dimension(spark, out, "dim_brand", with_batch=True).select(
        "brand_name", "brand_id", F.col("batch").alias("first_batch"))


def read_feeds(spark: SparkSession, behavior: str, electronics: str, jewelry: str, source_format: str = "landed") -> dict[str, DataFrame]:
    """The feeds to load, from landed tables or (``csv``) from one folder of files per feed."""
    return read_shop_feeds(spark, behavior, electronics, jewelry, source_format)
