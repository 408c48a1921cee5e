"""Company facts merged from several sources by a fixed precedence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lojista.functions.text import blank_to_null, light_key, squish
from lojista.plans.customer360 import STATUS_LABELS
from lojista.session import output_path, source_tag
from lojista.sinks.versioned import VersionedTable
from lojista.sources.tables import Tables

PATCHED_FIELDS = ("name", "manager", "channel", "integration")
MIN_KEY, MIN_PREFIX = 4, 5


def company_master(companies: DataFrame, accounts: DataFrame, registry: DataFrame, patches: DataFrame) -> DataFrame:
    """One row per company. Patches win over the registry, and the registry over the company and its account;
    only the status comes from the company first. Blank values never win."""
    value = blank_to_null("value")
    newest = F.struct("patched_at", "patch_id")
    patched = patches.groupBy("company_id").agg(*[
        F.max_by(value, F.when((F.lower(squish("field")) == f) & value.isNotNull(), newest)).alias(f"p_{f}") for f in PATCHED_FIELDS])
    registered = registry.select("company_id", *[blank_to_null(c).alias(f"r_{c}") for c in registry.columns
                                                 if c not in ("company_id", "plan_value")], F.lit(True).alias("in_registry"))
    owners = accounts.select("account_id", blank_to_null("manager").alias("a_manager"), blank_to_null("partner").alias("a_channel"),
                             blank_to_null("integration").alias("a_integration"))
    own = companies.select("company_id", "account_id", "status_code", blank_to_null("name").alias("c_name"),
                           blank_to_null("tax_id").alias("c_tax_id"))
    known = F.coalesce(*[F.when(F.col("status_code") == code, F.lit(label)) for code, label in STATUS_LABELS.items()])
    return (own.join(registered, "company_id", "left").join(owners, "account_id", "left").join(patched, "company_id", "left").select(
        "company_id", "account_id", F.coalesce("r_tax_id", "c_tax_id").alias("tax_id"),
        F.coalesce("p_name", "r_name", "c_name").alias("name"),
        *[F.coalesce(f"p_{f}", f"r_{f}", f"a_{f}").alias(f) for f in PATCHED_FIELDS[1:]],
        F.coalesce(known, F.lower("r_status")).alias("status"), F.coalesce("in_registry", F.lit(False)).alias("in_registry"),
        F.coalesce(*[f"p_{f}" for f in PATCHED_FIELDS]).isNotNull().alias("patched")))


def run_company_master(spark: SparkSession, root: str) -> DataFrame:
    """Commit the master as a new version and point the catalog view ``company_master_<source>`` at it."""
    t = Tables(spark, root)
    tag = source_tag(root)
    table = VersionedTable(spark, output_path(spark, "company_master", tag))
    version = table.commit(company_master(t.companies, t.accounts, t.company_registry, t.company_patches))
    name = f"company_master_{tag}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return spark.catalog.createTable(name, path=table.version_path(version), source="parquet")


def brand_totals(customers: DataFrame, items: DataFrame) -> DataFrame:
    """Invoice count and value by status of each brand: the billing customers whose names have one key."""
    quantity = F.greatest(F.coalesce("quantity", F.lit(1)), F.lit(1))
    value = F.coalesce("total_cents", F.col("price_cents") * quantity, F.lit(0))
    rows = items.select("customer_id", "invoice_id", "item_id", value.alias("cents"), F.lower(squish("status")).alias("status"))
    best = F.max(F.struct("cents", "status", "customer_id")).alias("best")
    once = (rows.filter(F.col("item_id").isNotNull()).groupBy("invoice_id", "item_id").agg(best)
            .select("best.customer_id", "invoice_id", "best.cents", "best.status")
            .unionByName(rows.filter(F.col("item_id").isNull()).drop("item_id")))
    brands = customers.select("customer_id", light_key("name").alias("brand_key")).filter(F.length("brand_key") >= MIN_KEY)
    statuses = {"paid": ("paid", "externally_paid"), "pending": ("pending",), "expired": ("expired",), "canceled": ("canceled",)}
    per_invoice = once.join(brands, "customer_id").groupBy("brand_key", "invoice_id").agg(
        *[F.sum(F.when(F.col("status").isin(*names), F.col("cents")).otherwise(0)).alias(c) for c, names in statuses.items()])
    return per_invoice.groupBy("brand_key").agg(F.count(F.lit(1)).alias("invoices"), *[
        (F.sum(c).cast("decimal(26,0)") / 100).cast("decimal(28,2)").alias(c) for c in statuses])


def match_brands(names: DataFrame, brands: DataFrame) -> DataFrame:
    """The brand of each company key: its own key, else the longest one where either begins with the other.

    Keys meet through their beginnings, so work grows with key lengths, not with pairs of names.
    """
    def beginnings(df: DataFrame, key: str) -> DataFrame:
        lengths = F.sequence(F.lit(MIN_PREFIX), F.length(key))
        return df.filter(F.length(key) >= MIN_PREFIX).select(key, F.explode(F.transform(
            lengths, lambda n: F.substring(F.col(key), F.lit(1), n))).alias("start"))

    best = F.min_by("brand_key", F.struct((-F.length("brand_key")).alias("length"), "brand_key")).alias("brand_key")
    longer = beginnings(brands, "brand_key").groupBy("start").agg(best).withColumnRenamed("start", "key")
    shorter = beginnings(names, "key").join(brands.withColumnRenamed("brand_key", "start"), "start").select("key", F.col("start").alias("brand_key"))
    near = names.join(longer, "key").select("key", "brand_key").unionByName(shorter).groupBy("key").agg(best)
    exact = brands.select(F.col("brand_key").alias("key"), F.lit(True).alias("own"))
    found = names.join(exact, "key", "left").join(near, "key", "left")
    return found.select("key", F.when(F.col("own"), F.col("key")).otherwise(F.col("brand_key")).alias("brand_key"),
                        F.when(F.col("own"), "exact").otherwise("prefix").alias("match")).filter(F.col("brand_key").isNotNull())


def company_billing_by_name(companies: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Invoice totals of each company from the brand that its name leads to."""
    totals = brand_totals(customers, items)
    keys = companies.select("company_id", light_key("name").alias("key")).filter(F.length("key") >= MIN_KEY)
    matched = match_brands(keys.select("key").distinct(), totals.select("brand_key"))
    return keys.join(matched, "key").join(totals, "brand_key").select(
        "company_id", "brand_key", "match", "invoices", "paid", "pending", "expired", "canceled")


def run_company_billing_by_name(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return company_billing_by_name(t.companies, t.billing_customers, t.invoice_items)
