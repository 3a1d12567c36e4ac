"""Shop staging, gates and incremental loads on hand-built feeds (all values made up)."""

import pytest
from pyspark.sql import functions as F

from starloom import storage
from starloom.plans import shop
from starloom.sources.landed import FEED_SCHEMAS


def _feeds(spark, multi=(), electronics=(), jewelry=()):
    def frame(feed, rows):
        names = FEED_SCHEMAS[feed].names
        return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], FEED_SCHEMAS[feed])
    return {"multi": frame("multi", multi), "electronics": frame("electronics", electronics),
            "jewelry": frame("jewelry", jewelry)}


def _row(month, time, brand="acme", code="a.b", price="10.00", user="7", event_type="view", session="s1", order="1"):
    return {"event_time": f"2024-{month:02d}-{time} UTC", "event_type": event_type, "product_id": "5",
            "category_id": "1", "category_code": code, "brand": brand, "price": price, "user_id": user,
            "user_session": session, "order_id": order, "quantity": "1",
            "source_file": f"x/2024-{['Jan', 'Feb', 'Mar'][month - 1]}-c000.csv"}


def test_untypable_number_fails_naming_feed_and_column(spark):
    feeds = _feeds(spark, multi=[_row(1, "05 10:00:00", price="12,5")])
    with pytest.raises(Exception, match="multi: column price"):
        shop.staged(feeds).collect()


def test_long_ids_survive_and_blanks_become_unknown(spark):
    feeds = _feeds(spark, multi=[_row(1, "05 10:00:00", user="1234567890123456789012345", brand="", code=None)])
    star = shop.build_shop_star(shop.staged(feeds))
    fact = star["fact"].collect()
    assert str(fact[0].user_id) == "1234567890123456789012345"
    assert (fact[0].brand_name, fact[0].category_code) == ("Unknown", "Unknown")
    assert sorted(r.brand_name for r in star["dim_brand"].collect()) == ["Unknown"]


def test_same_purchase_in_both_purchase_feeds_merges_and_fails_reconciliation(spark):
    purchase = _row(1, "05 10:00:00")
    feeds = _feeds(spark, multi=[_row(1, "05 09:00:00")], electronics=[purchase], jewelry=[purchase])
    rows = shop.staged(feeds)
    star = shop.build_shop_star(rows)
    assert star["fact"].where(F.col("event_type") == "NA").count() == 1
    rec = shop.reconciliation(rows, star["dim_product"], star["dim_brand"]).collect()
    assert [(r.feed_sum, r.fact_rows, r.passed) for r in rec] == [(3, 2, False)]


def test_batches_keep_stored_keys_and_give_new_brands_larger_ones(spark, scratch):
    jan = [_row(1, "05 09:00:00", brand="acme")]
    feb = [_row(2, "05 09:00:00", brand="acme"), _row(2, "06 09:00:00", brand="zeta")]
    feeds = _feeds(spark, multi=jan + feb, electronics=[_row(1, "05 10:00:00"), _row(2, "05 10:00:00")],
                   jewelry=[_row(1, "05 11:00:00"), _row(2, "05 11:00:00")])
    shop.run_shop_monthly_load(spark, feeds, "2024-Jan", scratch)
    before = {r.brand_name: r.brand_id for r in shop.read_dimension(spark, scratch, "dim_brand").collect()}
    shop.run_shop_monthly_load(spark, feeds, "2024-Feb", scratch)
    again = shop.run_shop_monthly_load(spark, feeds, "2024-Feb", scratch).count()
    history = {r.brand_name: (r.brand_id, r.first_batch) for r in shop.brand_history(spark, scratch).collect()}
    assert {b: history[b][0] for b in before} == before
    assert history["zeta"][1] == "2024-Feb" and history["zeta"][0] > max(before.values())
    assert history["Unknown"][1] == "2024-Jan"
    assert again == 4 and shop.read_fact(spark, scratch).count() == 7


def test_corrected_revenue_drops_days_that_a_batch_no_longer_has(spark, scratch):
    """Made-up purchases; the corrected February delivery has moved its only sale."""
    def rows(*sales):
        table = spark.createDataFrame([(f"{day} 10:00:00 UTC", brand, batch) for day, brand, batch in sales], "event_time string, brand string, batch_id string")
        return table.select("*", F.lit("jewelry").alias("feed"), F.lit("NA").alias("event_type"), F.lit("a.b").alias("category_code"), F.lit("s").alias("user_session"),
                            F.lit(2).cast("decimal(10,2)").alias("price"), F.lit(7).cast("decimal(25,0)").alias("user_id"))

    read = lambda: sorted((str(r.day), r.brand_name, r.bought) for r in shop.read_revenue(spark, scratch).collect())
    first = [("2024-01-05", "a", "2024-Jan"), ("2024-02-01", "a", "2024-Feb"), ("2024-01-05", "b", "2024-Feb")]
    for batch in ("2024-Jan", "2024-Feb"):
        shop.refresh_revenue(rows(*first), batch, scratch)
    assert read() == [("2024-01-05", "a", 1), ("2024-01-05", "b", 1), ("2024-02-01", "a", 1)]
    shop.refresh_revenue(rows(("2024-02-09", "a", "2024-Feb")), "2024-Feb", scratch)
    assert read() == [("2024-01-05", "a", 1), ("2024-02-09", "a", 1)]


def test_all_batches_read_the_feeds_once_and_write_a_file_per_day(spark, scratch, monkeypatch):
    """Made-up rows; every shuffled part stays a task of its own, as with large batches."""
    def month(m):
        return [_row(m, f"05 09:00:{s:02d}", brand=f"b{s}") for s in range(30)]
    feeds = _feeds(spark, multi=month(1) + month(2), electronics=[_row(1, "05 10:00:00"), _row(2, "05 10:00:00")],
                   jewelry=[_row(1, "05 11:00:00"), _row(2, "05 11:00:00")])
    calls, staged = [], shop.staged
    monkeypatch.setattr(shop, "staged", lambda f: calls.append(f) or staged(f))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        results = shop.run_shop_all_batches(spark, feeds, scratch)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert results == [("2024-Jan", "loaded"), ("2024-Feb", "loaded")] and len(calls) == 1
    assert sorted(map(tuple, shop.read_fact(spark, scratch).groupBy("batch_id").count().collect())) == [("2024-Feb", 32), ("2024-Jan", 32)]
    assert len(storage.list_files(spark, f"{scratch}/fact", ".parquet")) == 2
