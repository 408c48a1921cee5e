import os

from pyspark.sql import functions as F

from lojista.plans import customer360, orders
from lojista.sinks.versioned import VersionedTable
from lojista.sources.tables import Tables


def test_merge_rules(spark):
    fresh = spark.createDataFrame(
        [("a", None, 5, 0.0, {"2025-01": 1}, [0, 0]), ("b", "active", 1, 0.4, {}, [1, 2]),
         ("c", None, 3, None, {"2025-01": 3}, [])],
        "company_id string, status string, orders bigint, paid_share double, "
        "monthly_orders map<string,bigint>, weekly_orders array<bigint>")
    previous = spark.createDataFrame(
        [("a", "active", 7, 0.5, {"2024-12": 2, "2025-01": 1}, [3]), ("b", "deactivated", 0, 0.9, {"x": 1}, [9]),
         ("z", "active", 99, 1.0, {}, [])],
        "company_id string, status string, orders bigint, paid_share double, "
        "monthly_orders map<string,bigint>, weekly_orders array<bigint>")
    got = {r.company_id: r for r in customer360.merge_with_previous(fresh, previous).collect()}
    assert set(got) == {"a", "b", "c"}
    assert got["a"].status == "active" and got["b"].status == "active"
    assert got["a"].orders == 7 and got["b"].orders == 1
    assert got["a"].paid_share == 0.5 and got["b"].paid_share == 0.4 and got["c"].paid_share is None
    assert len(got["a"].monthly_orders) == 2 and got["b"].monthly_orders == {"x": 1}
    assert got["a"].weekly_orders == [0, 0] and got["c"].weekly_orders == []


def test_customer_360_one_row_per_company_and_kpis_agree(spark, data_root):
    root = os.path.join(data_root, "odd")
    t = Tables(spark, root)
    view = customer360.customer_360(t)
    assert view.count() == view.select("company_id").distinct().count() == t.companies.count()
    kpis = (orders.kpi_rollup(t.shop_orders).filter("grain = 'company'")
            .select("company_id", F.col("orders").alias("k_orders"), F.col("paid_amount").alias("k_paid")))
    joined = view.join(kpis, "company_id")
    assert joined.count() > 0
    assert joined.filter((F.col("orders") != F.col("k_orders")) | (F.col("paid_amount") != F.col("k_paid"))).count() == 0


def test_build_publishes_and_reruns_stably(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    first = customer360.run_customer_360_build(spark, root)
    second = customer360.run_customer_360_build(spark, root)

    def rows(df):
        return sorted(tuple(r) for r in df.select(*[F.to_json(F.struct(c)).alias(c) for c in df.columns]).collect())

    assert rows(first) == rows(second)
    assert first.count() == first.select("company_id").distinct().count() > 0


def test_collapsed_view_leaves_the_published_one(spark, scratch):
    def view(companies, orders):
        return spark.createDataFrame([(f"c{i}", "active", orders, orders * 10.0) for i in range(companies)],
                                     "company_id string, status string, orders bigint, amount double")

    table = VersionedTable(spark, os.path.join(scratch, "collapsed_view"))
    assert customer360.publish_view(view(10, 4), table)
    assert not customer360.publish_view(view(5, 9), table)
    assert not customer360.publish_view(view(10, 1), table)
    assert table.version() == 1 and table.read().agg(F.sum("orders")).first()[0] == 40
    assert customer360.publish_view(view(11, 4), table) and table.version() == 2
