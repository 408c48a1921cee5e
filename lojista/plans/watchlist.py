"""Companies at risk, listed for the manager who looks after them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lojista.functions.time import month_start
from lojista.operators.versions import current_orders
from lojista.plans.accounts import churned_ticket_companies
from lojista.sources.tables import Tables

# Points of each reason, in the order in which reasons are listed.
POINTS = {"drop_50": 30, "drop_30": 15, "no_orders": 25, "cancellations": 15, "no_integration": 10, "ticket": 30}
MIN_SCORE = 30
MAX_AMOUNT = 50000


def months_with_data(orders: DataFrame) -> DataFrame:
    """Per company: counted orders of its last three months that have any order, and of the three before those."""
    dated = current_orders(orders).filter(F.col("created_at").isNotNull() & F.col("company_id").isNotNull())
    months = dated.groupBy("company_id", month_start("created_at").alias("month")).agg(
        F.count_if((F.col("amount") > 0) & (F.col("amount") < MAX_AMOUNT)).alias("counted"), F.count(F.lit(1)).alias("orders"),
        F.count_if("is_canceled").alias("canceled"), F.count_if("is_paid").alias("paid"))
    age = F.row_number().over(Window.partitionBy("company_id").orderBy(F.col("month").desc()))

    def counted(first: int, last: int):
        return F.sum(F.when(F.col("age").between(first, last), F.col("counted")).otherwise(0))

    return months.withColumn("age", age).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("months"), counted(1, 3).alias("recent"), counted(4, 6).alias("prior"), counted(1, 1).alias("last"),
        *[F.sum(c).alias(c) for c in ("orders", "canceled", "paid")])


def churn_watchlist(companies: DataFrame, accounts: DataFrame, orders: DataFrame, tickets: DataFrame) -> DataFrame:
    """Companies whose reasons reach the least score, ranked within their manager. Companies without a manager form a group."""
    flagged = churned_ticket_companies(tickets, companies).withColumn("has_ticket", F.lit(True))
    c = (companies.select("company_id", "account_id", "has_integration").join(accounts.select("account_id", "manager"), "account_id", "left")
         .join(months_with_data(orders), "company_id", "left").join(flagged, "company_id", "left").fillna(0, ["recent", "prior"]))
    compared = F.col("months") >= 4
    halved = compared & (F.col("recent") * 2 < F.col("prior"))
    holds = {"drop_50": halved, "drop_30": compared & ~halved & (F.col("recent") * 10 < F.col("prior") * 7), "no_orders": F.col("last") == 0,
             "cancellations": (F.col("orders") > 10) & (F.col("canceled") * 10 > F.col("paid") * 3),
             "no_integration": ~F.coalesce("has_integration", F.lit(False)), "ticket": F.col("has_ticket")}
    score = sum((F.when(holds[r], points).otherwise(0) for r, points in POINTS.items()), F.lit(0))
    scored = c.select("company_id", "manager", F.least(score, F.lit(100)).alias("score"),
                      F.array_compact(F.array(*[F.when(holds[r], F.lit(r)) for r in POINTS])).alias("reasons"), "recent", "prior")
    place = F.row_number().over(Window.partitionBy("manager").orderBy(F.col("score").desc(), "company_id"))
    return scored.filter(F.col("score") >= MIN_SCORE).select("company_id", "manager", place.alias("place"), "score", "reasons", "recent", "prior")


def run_churn_watchlist(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return churn_watchlist(t.companies, t.accounts, t.shop_orders, t.tickets)
