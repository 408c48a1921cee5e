"""Survey respondents, form submissions and the monthly satisfaction sheet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lojista.functions.identifiers import phone_key
from lojista.functions.text import squish
from lojista.plans.accounts import nps_value
from lojista.sources.tables import Tables

NO_ROLE = "no role"


def match_respondents(users: DataFrame, roles: DataFrame, responses: DataFrame) -> DataFrame:
    """Users whose phone's last ten digits occur among survey respondents,
    with full name and role (``no role`` when the user has none).

    A semi-join on the phone key: each user appears once however many
    responses share the phone; a user's roles are folded to one value (the
    smallest) before the join so the result never multiplies.
    """
    respondents = responses.select(phone_key("phone").alias("phone_key")).filter(F.col("phone_key").isNotNull())
    role = roles.filter(F.col("role").isNotNull()).groupBy("user_id").agg(F.min("role").alias("role"))
    full_name = F.nullif(squish(F.concat_ws(" ", "first_name", "last_name")), F.lit(""))
    return (users.withColumn("phone_key", phone_key("phone"))
            .join(respondents.distinct(), "phone_key", "left_semi")
            .join(role, "user_id", "left")
            .select("user_id", full_name.alias("full_name"), "phone", "phone_key",
                    F.coalesce("role", F.lit(NO_ROLE)).alias("role")))


def nps_by_role(users: DataFrame, roles: DataFrame, responses: DataFrame) -> DataFrame:
    """Net promoter score of each platform role; ``unknown`` stands for respondents who are no users.

    A response counts once, also where users share its phone: then the first role by name counts, and ``no role`` last.
    """
    found = match_respondents(users, roles, responses).groupBy("phone_key").agg(
        F.min_by("role", F.struct(F.col("role") == NO_ROLE, "role")).alias("role"))
    scored = responses.filter(F.col("score").between(0, 10)).select("score", phone_key("phone").alias("phone_key"))
    totals = scored.join(found, "phone_key", "left").groupBy(F.coalesce("role", F.lit("unknown")).alias("role")).agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(F.col("score") >= 9).alias("promoters"), F.count_if(F.col("score") <= 6).alias("detractors"))
    return totals.withColumn("nps", nps_value(F.col("promoters"), F.col("detractors"), F.col("responses")))


# ------------------------------------------------------------- form scores

_FORMS = "array<struct<submittedAt: bigint, values: array<struct<name: string, value: string>>>>"


def form_scores(documents: DataFrame, company_fields: tuple[str, ...] = ("company", "store_name", "brand"),
                ratings: tuple[str, ...] = ("product_rating", "team_rating")) -> DataFrame:
    """Company, UTC date and ratings (0 to 10) of each form submission on landed pages.

    Each of ``ratings`` is a column, null where the answer holds no number. The company is the answer to
    whichever of ``company_fields`` the form has. Of repeated answers the last counts; a page that was delivered
    again adds nothing. Submissions without a company or any rating, and those of test companies, are left out.
    """
    forms = (documents.filter(F.col("source") == "form_submissions")
             .select(F.explode(F.try_variant_get(F.try_parse_json("body"), "$.results", _FORMS)).alias("form")).select("form.*").distinct())

    def answer(name: str) -> Column:
        return F.try_element_at(F.filter("values", lambda pair: pair["name"] == name), F.lit(-1))["value"]

    scored = forms.select(
        F.to_date(F.timestamp_millis("submittedAt")).alias("submitted_on"),
        F.try_element_at(F.filter(F.array(*[squish(answer(name)) for name in company_fields]), lambda text: text != ""), F.lit(1)).alias("company"),
        *[F.regexp_substr(answer(name), F.lit(r"\b(10|[0-9])\b")).cast("int").alias(name) for name in ratings])
    return scored.filter(~F.lower("company").contains("teste") & F.coalesce(*ratings).isNotNull())


def run_form_scores(spark: SparkSession, root: str) -> DataFrame:
    return form_scores(Tables(spark, root).landed_documents)


# ------------------------------------------------------- satisfaction sheet

# Portuguese month names of the sheet headers, January first.
MONTH_NAMES = ["janeiro", "fevereiro", "marco", "abril", "maio", "junho", "julho", "agosto", "setembro",
               "outubro", "novembro", "dezembro"]
YEAR_ROW, MONTH_ROW = 1, 2
CSAT_LABEL = "csat"


def fill_period_headers(cells: DataFrame) -> DataFrame:
    """Year and month of every column of every sheet.

    A merged header holds its value in its first column only; each column
    takes the nearest year and valid month name at or to its left. The
    window spans one sheet's header cells, so it is bounded by sheet width.
    """
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]),
                                F.lower(F.translate(F.trim(F.col("value")), "çÇ", "cC")))
    heads = (cells.filter(F.col("col") > 0)
             .groupBy("sheet", "col").agg(
                 F.max(F.when(F.col("row") == YEAR_ROW, F.regexp_extract("value", r"(\d{4})", 1).try_cast("int")))
                 .alias("_y"),
                 F.max(F.when((F.col("row") == MONTH_ROW) & (month_no > 0), month_no)).alias("_m")))
    w = Window.partitionBy("sheet").orderBy("col").rowsBetween(Window.unboundedPreceding, 0)
    filled = heads.select("sheet", "col", F.last("_y", ignorenulls=True).over(w).alias("year"),
                          F.last("_m", ignorenulls=True).over(w).alias("month_no"))
    return filled.filter(F.col("year").isNotNull() & F.col("month_no").isNotNull()).select(
        "sheet", "col", F.make_date("year", "month_no", F.lit(1)).alias("month"))


def _labelled_rows(cells: DataFrame) -> DataFrame:
    return (cells.filter(F.col("col") == 0)
            .select("sheet", "row", F.lower(F.trim(F.col("value"))).alias("label")))


def monthly_csat(cells: DataFrame, labels: tuple[str, ...] = (CSAT_LABEL,)) -> DataFrame:
    """Per month: the average of the chosen rows per week (column), then the
    unweighted average of the weeks, to 4 decimals, with the week count.
    Non-numeric cells are skipped, and so are months without numbers."""
    rows = _labelled_rows(cells).filter(F.col("label").isin(*[x.lower() for x in labels]))
    value = F.regexp_replace(F.trim(F.col("value")), ",", ".").try_cast("double")
    data = (cells.filter(F.col("col") > 0).join(rows, ["sheet", "row"], "left_semi")
            .select("sheet", "col", value.alias("v")).filter(F.col("v").isNotNull())
            .join(fill_period_headers(cells), ["sheet", "col"]))
    weekly = data.groupBy("sheet", "month", "col").agg(F.avg("v").alias("week_avg"))
    return weekly.groupBy("sheet", "month").agg(
        F.round(F.avg("week_avg"), 4).alias("csat"), F.count(F.lit(1)).alias("weeks"))


def extract_comment_ratings(cells: DataFrame) -> DataFrame:
    """Ratings written in the comments of the first CSAT row of each sheet:
    one row per ``score - company (note)`` line with its month and the
    cell's value; other lines are reported with ``parsed`` false."""
    first = (_labelled_rows(cells).filter(F.col("label") == CSAT_LABEL)
             .withColumn("_r", F.row_number().over(Window.partitionBy("sheet").orderBy("row")))
             .filter("_r = 1").select("sheet", "row"))
    commented = (cells.filter((F.col("col") > 0) & F.col("comment").isNotNull())
                 .join(first, ["sheet", "row"]).join(fill_period_headers(cells), ["sheet", "col"]))
    lines = commented.select("sheet", "month", "col", F.col("value").alias("cell_value"),
                             F.posexplode(F.split("comment", r"\r?\n")).alias("line_no", "line"))
    lines = lines.filter(F.trim("line") != "")
    # The score ends at the first dash; brackets at the end of the line hold the note.
    parts = F.split(F.translate("line", "–—", "--"), "-", 2)
    score = F.replace(F.trim(parts[0]), F.lit(","), F.lit(".")).try_cast("double")
    rest = F.when(score.isNotNull(), F.trim(F.get(parts, F.lit(1))))
    noted = F.endswith(rest, F.lit(")")) & F.contains(rest, F.lit("("))
    note = F.substring_index(F.rtrim(rest, F.lit(")")), "(", -1)
    company = F.when(noted, F.substring(rest, F.lit(1), F.length(rest) - F.length(F.substring_index(rest, "(", -1)) - 1)).otherwise(rest)
    return lines.select("sheet", "month", "col", "line_no", "cell_value",
                        score.alias("score"),
                        F.nullif(F.trim(company), F.lit("")).alias("company"),
                        F.nullif(F.when(noted, F.trim(note)), F.lit("")).alias("note"),
                        score.isNotNull().alias("parsed"))
