import datetime as dt

from strata.streaming import prices

DAY = dt.datetime(2026, 1, 1)


def test_a_batch_is_dealt_out_by_product_once(spark):
    rows = spark.createDataFrame([(1, DAY, 2.0)], "id long, landed_at timestamp, price float")
    stored = spark.createDataFrame([(1, DAY, 1.0, None, 0), (2, DAY, 5.0, None, 0)], prices.PRICES)
    priced = prices.with_previous_price(rows, stored)
    assert sorted(map(tuple, priced.collect())) == [(1, DAY, 1.0, None), (1, DAY, 2.0, 1.0)]
    assert prices.with_previous_price(rows, stored)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_batches_carry_only_the_columns_that_count(spark, tmp_path, monkeypatch):
    products = [(1, 2.0, "a name", DAY), (2, None, "no price", DAY), (None, 3.0, "no id", DAY)]
    spark.createDataFrame(products, "id long, price float, name string, landed_at timestamp").write.parquet(f"{tmp_path}/in")
    seen = []
    monkeypatch.setattr(prices, "store_prices", lambda spark, batch, batch_id, out_dir: seen.append((batch.columns, batch.count())))
    prices.run_until_done(prices.start_price_changes(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/checkpoint", 1000))
    assert seen == [(prices.OBSERVED, 1)]
