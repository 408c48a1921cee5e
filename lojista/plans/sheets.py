"""Ratings and fees kept by hand in spreadsheets, read from their rows and cells."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lojista.functions.identifiers import digits
from lojista.functions.text import blank_to_null, fold, squish
from lojista.operators.conform import Field, conform_cells, first_reason, ignored_headers
from lojista.plans.surveys import CSAT_LABEL, MONTH_NAMES, MONTH_ROW, YEAR_ROW
from lojista.session import ensure_checkpoint_dir, output_path, source_tag
from lojista.sinks.versioned import VersionedTable
from lojista.sources.tables import Tables

log = logging.getLogger(__name__)

NUMBER = r"^[0-9]+([.,][0-9]+)?$"
CONTROL_SHEET = "controle"
ID_HEADERS, NAME_HEADERS, FEE_HEADERS = ("company*id", "companyid"), ("marcas",), ("mensalidade",)
# Words in a price-list line that mark an add-on rather than the main plan.
ADDON_WORDS = ("assistente", "integracao", "pacote")


def _number(text: Column) -> Column:
    return F.when(squish(text).rlike(NUMBER), F.replace(squish(text), F.lit(","), F.lit(".")).try_cast("double"))


def comment_lines(rows: DataFrame) -> DataFrame:
    """Every line of the comments in the topmost satisfaction row of each sheet; ``company`` is null where it is no rating.

    A rating reads ``score - company (note)``. Its month comes from the nearest year and month name at or left of its column.
    """
    sheet = ["workbook", "sheet"]
    current = rows.groupBy(*sheet, "row_no").agg(F.max_by("cells", "row_id").alias("cells"))
    # Cells in column order; the last of a column's cells counts.
    placed = current.withColumn("cells", F.array_sort(F.transform("cells", lambda c, i: F.struct(
        c["col_no"].alias("col_no"), i.alias("place"), c["value"].alias("value"), c["comment"].alias("comment")))))
    placed = placed.withColumn("cells", F.filter("cells", lambda c, i: F.coalesce(
        F.get("cells", i + 1)["col_no"] != c["col_no"], F.lit(True))))
    label = F.lower(squish(F.get(F.filter("cells", lambda c: c["col_no"] == 1), F.lit(0))["value"]))
    sheets = placed.groupBy(*sheet).agg(
        F.min_by("cells", F.when(label == CSAT_LABEL, F.col("row_no"))).alias("ratings"),
        F.max_by("cells", F.when(F.col("row_no") == YEAR_ROW, 1)).alias("years"),
        F.max_by("cells", F.when(F.col("row_no") == MONTH_ROW, 1)).alias("months"))
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    sheets = sheets.select(
        *sheet, F.explode("ratings").alias("cell"),
        F.filter("years", lambda c: squish(c["value"]).rlike("^[0-9]+$")).alias("years"),
        F.filter("months", lambda c: F.array_contains(names, fold(c["value"]))).alias("months"))

    def nearest(heads: str) -> Column:
        return F.try_element_at(F.filter(heads, lambda c: c["col_no"] <= F.col("cell.col_no")), F.lit(-1))["value"]

    month_no = F.lpad(F.array_position(names, fold(nearest("months"))).cast("string"), 2, "0")
    lines = sheets.filter(F.col("cell.comment").isNotNull()).select(
        *sheet, F.col("cell.col_no").alias("col_no"),
        F.concat(squish(nearest("years")), F.lit("-"), month_no, F.lit("-01")).try_cast("date").alias("month"),
        _number(F.col("cell.value")).alias("cell_value"), F.posexplode(F.split("cell.comment", r"\r?\n")).alias("pos", "line"))
    parts = F.split(F.translate("line", "–—", "--"), "-", 2)
    score = _number(parts[0])
    # The company keeps its own dashes, so it is cut from the line as written.
    rest = squish(F.substring(F.col("line"), F.length(parts[0]) + 2, F.length("line")))
    opening = F.when(F.endswith(rest, F.lit(")")), F.nullif(F.instr(rest, "("), F.lit(0)))
    company = blank_to_null(F.when(opening.isNotNull(), F.substring(rest, F.lit(1), opening - 1)).otherwise(rest))
    note = squish(F.substring(rest, opening + 1, F.length(rest) - opening - 1))
    rated = score.isNotNull() & company.isNotNull()
    return lines.select(*sheet, "col_no", (F.col("pos") + 1).alias("line_no"), "month", F.when(rated, company).alias("company"),
                        F.when(rated, score).alias("score"), F.when(rated, note).alias("note"), "cell_value",
                        (squish("line") == "").alias("blank"))


def run_csat_comment_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Ratings written in cell comments; the number of other lines that aren't blank goes to the log."""
    ensure_checkpoint_dir(spark)
    lines = comment_lines(Tables(spark, root).sheet_rows).checkpoint()
    log.warning("%d comment lines hold no rating", lines.filter(F.col("company").isNull() & ~F.col("blank")).count())
    return lines.filter(F.col("company").isNotNull()).drop("blank")


def _under(headers: tuple[str, ...]) -> Column:
    """First non-blank value of a row under one of the headers, trimmed."""
    return squish(F.get(F.filter("cells", lambda c: F.lower(squish(c["header"])).isin(*headers) & (squish(c["value"]) != "")), F.lit(0))["value"])


def _fee(text: str | Column) -> Column:
    """Amount with ``R$`` dropped; dots are thousands marks only beside a comma. Null when that is no number."""
    bare = squish(F.regexp_replace(text, r"(?i)R\$", ""))
    plain = F.when(F.contains(bare, F.lit(",")), F.replace(F.replace(bare, F.lit("."), F.lit("")), F.lit(","), F.lit("."))).otherwise(bare)
    return plain.try_cast("decimal(18,2)")


def company_fees(companies: DataFrame, rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Monthly fee of each company: the first positive one of control sheet, newest price list and registry."""
    control = rows.filter(F.lower(squish("sheet")) == CONTROL_SHEET).select(
        "row_id", _under(ID_HEADERS).alias("id"), F.lower(_under(NAME_HEADERS)).alias("name"), _under(FEE_HEADERS).alias("fee"))

    def newest(key: str) -> DataFrame:
        return control.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias(f"_{key}")).agg(
            F.max_by(F.struct(_fee("fee").alias("fee")), "row_id").alias(f"by_{key}"))

    edition = F.regexp_extract(squish("sheet"), r"(0[1-9]|1[0-2])-?([0-9]{4})$", 2).try_cast("int") * 100 + F.regexp_extract(
        squish("sheet"), r"(0[1-9]|1[0-2])-?([0-9]{4})$", 1).try_cast("int")
    editions = rows.withColumn("edition", edition).filter(F.col("edition").isNotNull())
    prices = editions.filter(F.col("edition") == editions.agg(F.max("edition")).scalar()).select(
        "row_no", "row_id", digits(_under(("cnpj",))).alias("_tax"), fold(_under(("plano",))).alias("plan"), _under(("total",)).alias("total"))
    addon = F.coalesce(F.col("plan").rlike("|".join(ADDON_WORDS)), F.lit(False))
    listed = prices.filter(F.length("_tax") >= 11).groupBy("_tax").agg(
        F.min_by(_fee("total"), F.struct(addon.alias("addon"), "row_no", "row_id")).alias("listed"))
    joined = (companies.select("company_id", digits("tax_id").alias("_tax"), F.lower(blank_to_null("name")).alias("_name"))
              .join(newest("id"), F.col("company_id") == F.col("_id"), "left").join(newest("name"), "_name", "left")
              .join(listed, "_tax", "left").join(registry.select("company_id", "plan_value"), "company_id", "left"))
    by_sheet = F.coalesce("by_id", "by_name")["fee"]
    sources = {"control": by_sheet, "price_list": F.col("listed"), "registry": F.col("plan_value")}
    return joined.select("company_id", F.coalesce(*[F.when(v > 0, v) for v in sources.values()]).cast("decimal(18,2)").alias("fee"),
                         F.coalesce(*[F.when(v > 0, F.lit(k)) for k, v in sources.items()], F.lit("none")).alias("source"))


def run_company_fees(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return company_fees(t.companies, t.sheet_rows, t.company_registry)


CONTROL_FIELDS = [Field("company_id", ("companyid",)), Field("name", ("marcas",)), Field("fee", ("mensalidade",), _fee),
                  Field("stage", ("etapahub",)), Field("note", ("obs",))]


def control_sheet(rows: DataFrame, companies: DataFrame) -> DataFrame:
    """Typed rows of the control sheet; ``reason`` says why a row can't be used and is null for accepted ones.

    Of several rows for one company the last one counts.
    """
    typed = conform_cells(rows, CONTROL_FIELDS)
    newest = typed.filter("company_id is not null").groupBy("company_id").agg(F.max("row_id").alias("_newest"))
    known = companies.select("company_id", F.lit(True).alias("_known")).distinct()
    reason = first_reason({"no_company": F.col("company_id").isNull(), "unknown_company": F.col("_known").isNull(),
                           "replaced": F.col("row_id") < F.col("_newest")})
    return typed.join(newest, "company_id", "left").join(known, "company_id", "left").select(
        "row_id", *[field.name for field in CONTROL_FIELDS], reason.alias("reason"))


def run_control_sheet_load(spark: SparkSession, root: str) -> DataFrame:
    """Write accepted rows to the table of controlled companies and the others to its quarantine; return both.

    Headers that no column reads go to the log.
    """
    t = Tables(spark, root)
    ensure_checkpoint_dir(spark)
    rows = t.sheet_rows.filter(F.lower(squish("sheet")) == CONTROL_SHEET)
    loaded = control_sheet(rows, t.companies).checkpoint()
    place = output_path(spark, "control_sheet", source_tag(root))
    VersionedTable(spark, f"{place}/companies").commit(loaded.filter("reason is null").drop("reason"))
    VersionedTable(spark, f"{place}/quarantine").commit(loaded.filter("reason is not null"))
    for header, cells in ignored_headers(rows, CONTROL_FIELDS).orderBy(F.desc("cells"), "header").limit(20).collect():
        log.warning("control sheet: header %r is ignored, %d cells below it", header, cells)
    return loaded
