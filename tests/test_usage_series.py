import datetime as dt

from pyspark.sql import functions as F

from lojista.plans import usage


def _orders(spark, rows):
    # Made-up orders: (order_id, account_id, created_at, amount, sale_type, event)
    df = spark.createDataFrame(rows, "order_id string, account_id bigint, created_at timestamp_ntz, amount double, "
                                     "sale_type string, event string")
    return (df.withColumn("updated_at", F.col("created_at")).withColumn("payment_status", F.lit(None).cast("string"))
            .withColumn("payment_method", F.lit("pix")))


def test_weekly_pivot_counts_and_other(spark):
    mon = dt.datetime(2025, 3, 3, 10)
    rows = [("a", 1, mon, 10.0, "direct", "click"), ("b", 1, mon + dt.timedelta(days=2), 5.0, "Influenced", "click"),
            ("c", 1, mon + dt.timedelta(days=3), 7.0, None, "view"), ("d", 1, mon + dt.timedelta(days=7), 1.0,
                                                                      "whatever", None)]
    got = {r.week: r for r in usage.weekly_sale_type_pivot(_orders(spark, rows), event="event").collect()}
    w1, w2 = got[dt.date(2025, 3, 3)], got[dt.date(2025, 3, 10)]
    assert (w1.direct_orders, w1.influenced_orders, w1.other_orders) == (1, 1, 1)
    assert float(w1.direct_amount) == 10.0 and float(w1.other_amount) == 7.0
    assert w1.events == {"click": 2, "view": 1}
    assert w2.other_orders == 1 and w2.events == {}


def test_overlay_series(spark):
    base = spark.createDataFrame([("a", dt.date(2025, 1, 1), 5, 1.0, "x"), ("a", dt.date(2025, 2, 1), 6, 2.0, "y"),
                                  ("b", dt.date(2025, 1, 1), 7, 3.0, "z")],
                                 "company_id string, month date, orders int, gmv double, note string")
    patch = spark.createDataFrame([("a", dt.date(2025, 1, 1), 50), ("a", dt.date(2025, 3, 1), 9)],
                                  "company_id string, month date, orders int")
    got = {(r.company_id, r.month): r for r in usage.overlay_series(base, patch, ["company_id"], ["orders"]).collect()}
    assert got[("a", dt.date(2025, 1, 1))].orders == 50 and got[("a", dt.date(2025, 1, 1))].gmv == 1.0
    assert got[("a", dt.date(2025, 2, 1))].orders == 6
    assert got[("a", dt.date(2025, 3, 1))].orders == 9 and got[("a", dt.date(2025, 3, 1))].gmv == 0
    assert got[("b", dt.date(2025, 1, 1))].orders == 7
    zeroed = {(r.company_id, r.month): r.orders for r in
              usage.overlay_series(base, patch, ["company_id"], ["orders"], zero_missing=True).collect()}
    assert zeroed[("a", dt.date(2025, 2, 1))] == 0 and zeroed[("b", dt.date(2025, 1, 1))] == 7
