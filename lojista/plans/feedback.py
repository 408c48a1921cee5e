"""Ratings from form submissions, which know an account only by a name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lojista.functions.text import light_key, squish
from lojista.operators.matching import overlapping_names
from lojista.sources.tables import Tables

NAME_FIELDS = ("brand", "store_name", "company")
PRODUCT_FIELD, TEAM_FIELD = "product_rating", "team_rating"
EPOCH, DAY_MS = "1970-01-01", 86_400_000


def submissions(documents: DataFrame) -> DataFrame:
    """Name, UTC month and ratings of every form submission; those without a score or name and test ones are left out.

    Each delivered submission counts, also when it equals another. A rating is the first number in its answer.
    """
    forms = documents.filter(F.col("source") == "form_submissions").select(
        F.explode(F.try_variant_get(F.try_parse_json("body"), "$.results", "array<variant>")).alias("form"))
    forms = forms.select(F.try_variant_get("form", "$.submittedAt", "bigint").alias("at"),
                         F.try_variant_get("form", "$.values", "array<struct<name: string, value: string>>").alias("answers"))

    def answer(name: str) -> Column:
        return F.try_element_at(F.filter("answers", lambda pair: pair["name"] == name), F.lit(-1))["value"]

    def rating(name: str) -> Column:
        return F.replace(F.regexp_substr(answer(name), F.lit(r"[0-9]+([.,][0-9]+)?")), F.lit(","), F.lit(".")).try_cast("double")

    names = F.filter(F.array(*[squish(answer(field)) for field in NAME_FIELDS]), lambda name: name != "")
    day = F.date_add(F.lit(EPOCH).cast("date"), F.floor(F.col("at") / DAY_MS).cast("int"))
    read = forms.select(F.get(names, F.lit(0)).alias("name"), F.trunc(day, "MM").alias("month"), rating(PRODUCT_FIELD).alias("product"), rating(TEAM_FIELD).alias("team"))
    return read.withColumn("score", F.coalesce("product", "team")).filter(F.col("score").isNotNull() & ~F.contains(F.lower("name"), F.lit("teste")))


def account_feedback(documents: DataFrame, accounts: DataFrame) -> DataFrame:
    """Monthly average ratings of each account; submissions whose name fits no account have a null account.

    A name fits the account with the same key, else the longest key that contains it or lies in it.
    """
    given = submissions(documents).withColumn("key", light_key("name"))
    owners = accounts.select(light_key("name").alias("owner"), "account_id").filter("owner is not null").groupBy("owner").agg(F.min("account_id").alias("account_id"))
    keys = given.select("key").filter("key is not null").distinct()
    near = overlapping_names(keys, "key", owners.select("owner"), "owner", min_length=5, min_ratio=0.4)
    found = keys.withColumn("owner", F.col("key")).unionByName(near).join(owners, "owner")
    best = F.min_by("account_id", F.struct(F.col("owner") != F.col("key"), -F.length("owner"), "account_id")).alias("account_id")
    return given.join(found.groupBy("key").agg(best), "key", "left").groupBy("account_id", "month").agg(
        F.count(F.lit(1)).alias("responses"), *[F.avg(c).alias(c) for c in ("product", "team", "score")])


def run_account_feedback(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return account_feedback(t.landed_documents, t.accounts)
