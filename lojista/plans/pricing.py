"""Match companies to price-list lines.

The price list arrives as spreadsheet lines: ``sheet``, ``line_no``,
``tax_id``, ``name``, ``description`` and ``billed_total``. Several
editions of a sheet family are kept side by side (``Precos 01-2026``,
``Precos 0226``), so only the newest edition of each family counts. A
customer may have several lines (the plan and add-ons); its main line is
the first one that is not an add-on.

Companies then match lines through a cascade, the first tier that finds a
line winning: the full tax id, the 8-digit tax root, the exact name key
(3+ characters), and name containment either way (both keys 5+
characters). Ties within a tier go to the highest billed total, then to the
line found first. Every tier is an equi-join or a k-gram blocked join, so no
tier compares all pairs. The best line of each root and name is chosen before
companies join it, so many companies and lines of one name don't multiply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lojista.functions.identifiers import digits
from lojista.functions.text import light_key
from lojista.operators.matching import containment_pairs
from lojista.operators.versions import latest_per_key
from lojista.session import ensure_checkpoint_dir

# Words that mark an add-on line rather than a plan.
ADDON_PATTERN = r"(?i)(assistente|integra[cç][aã]o|pacote)"

TIERS = {1: "tax_id", 2: "tax_root", 3: "name", 4: "containment"}


def sheet_period(sheet: str | Column) -> Column:
    """First day of the month a sheet name carries (``MM-YYYY``,
    ``MMYYYY``, or a trailing ``MM-YY`` / ``MMYY``), else NULL."""
    s = F.col(sheet) if isinstance(sheet, str) else sheet
    long_m = F.regexp_extract(s, r"(\d{2})[-_/ ]?(\d{4})", 1)
    long_y = F.regexp_extract(s, r"(\d{2})[-_/ ]?(\d{4})", 2)
    short_m = F.regexp_extract(s, r"(\d{2})[-_/ ]?(\d{2})\s*$", 1)
    short_y = F.regexp_extract(s, r"(\d{2})[-_/ ]?(\d{2})\s*$", 2)
    month = F.when(long_m != "", long_m).otherwise(F.nullif(short_m, F.lit("")))
    year = F.when(long_m != "", long_y).otherwise(F.concat(F.lit("20"), F.nullif(short_y, F.lit(""))))
    return F.try_to_date(F.concat_ws("-", year, month, F.lit("01")), "yyyy-MM-dd")


def sheet_family(sheet: str | Column) -> Column:
    s = F.col(sheet) if isinstance(sheet, str) else sheet
    return F.trim(F.lower(F.regexp_replace(s, r"\d{2}[-_/ ]?(\d{4}|\d{2})\s*$|\d{2}[-_/ ]?\d{4}", "")))


def latest_edition(lines: DataFrame) -> DataFrame:
    """Lines of the newest edition of each sheet family; a family without
    dated sheets keeps its first sheet by name."""
    sheets = (lines.select("sheet").distinct()
              .withColumn("_family", sheet_family("sheet")).withColumn("_period", sheet_period("sheet")))
    w = Window.partitionBy("_family").orderBy(F.col("_period").desc_nulls_last(), F.col("sheet"))
    newest = sheets.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select("sheet")
    return lines.join(newest, "sheet", "left_semi")


def main_plan(lines: DataFrame, addon_pattern: str = ADDON_PATTERN) -> DataFrame:
    """One row per tax id of 11+ digits: its first non-add-on line (else its
    first line) and the descriptions of all its lines in sheet order."""
    keyed = (lines.withColumn("tax_digits", digits("tax_id")).filter(F.length("tax_digits") >= 11)
             .withColumn("_addon", F.coalesce(F.col("description").rlike(addon_pattern), F.lit(False))))
    w = Window.partitionBy("tax_digits").orderBy("_addon", "line_no", "sheet")
    entry = F.struct("line_no", "description")
    everything = keyed.groupBy("tax_digits").agg(
        F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["description"]).alias("all_lines"))
    first = keyed.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "_addon")
    return first.join(everything, "tax_digits")


def _best(cands: DataFrame, *key: str) -> DataFrame:
    """The line of each key with the highest billed total, then the one found first."""
    return latest_per_key(cands, key[:1], [*key[1:], F.col("billed_total").desc_nulls_last(), "sheet", "line_no", "tax_digits"])


def match_plans(companies: DataFrame, lines: DataFrame, addon_pattern: str = ADDON_PATTERN) -> DataFrame:
    """Each company with its matched main plan line and the tier that found
    it (companies with no match are kept with NULLs)."""
    plans = main_plan(latest_edition(lines), addon_pattern).withColumn("_root", F.substring("tax_digits", 1, 8)) \
        .withColumn("_nk", light_key("name"))
    plan_cols = ["tax_digits", "sheet", "line_no", "name", "description", "billed_total", "all_lines"]
    # Each tier reads both keyed sides; they are staged once on shared
    # storage instead of being rebuilt from the sources per tier.
    ensure_checkpoint_dir(companies.sparkSession)
    comp = companies.select("company_id", digits("tax_id").alias("_cd"), light_key("name").alias("_ck")).checkpoint()
    p = plans.select(*plan_cols, "_root", "_nk").checkpoint()
    # Candidates are named by tax_digits, which is unique among the plans, with what ranks them.
    rank = ["tax_digits", "billed_total", "sheet", "line_no"]
    named = _best(p.select("_nk", *rank), "_nk")
    by_id = comp.join(p, comp._cd == p.tax_digits).select("company_id", *rank, F.lit(1).alias("tier"))
    by_root = (comp.filter(F.length("_cd") >= 14).join(_best(p.select("_root", *rank), "_root"), F.substring("_cd", 1, 8) == F.col("_root"))
               .select("company_id", *rank, F.lit(2).alias("tier")))
    by_name = (comp.filter(F.length("_ck") >= 3).join(named, F.col("_ck") == F.col("_nk"))
               .select("company_id", *rank, F.lit(3).alias("tier")))
    found = by_id.unionByName(by_root).unionByName(by_name).checkpoint()
    rest = comp.join(found.select("company_id"), "company_id", "left_anti").checkpoint()
    ckeys = rest.select("_ck").filter(F.length("_ck") >= 5).distinct()
    pkeys = p.select("_nk").filter(F.length("_nk") >= 5).distinct()
    key_pairs = (containment_pairs(ckeys, pkeys, "_ck", "_ck", "_nk", "_nk", k=5, min_inner=5)
                 .unionByName(containment_pairs(pkeys, ckeys, "_nk", "_nk", "_ck", "_ck", k=5, min_inner=5))
                 .distinct())
    by_contain = (rest.join(_best(key_pairs.join(named, "_nk"), "_ck"), "_ck")
                  .select("company_id", *rank, F.lit(4).alias("tier")))
    best = _best(found.unionByName(by_contain), "company_id", "tier").select("company_id", "tier", "tax_digits").join(p, "tax_digits")
    tier_name = F.element_at(F.create_map(*[x for k, v in TIERS.items() for x in (F.lit(k), F.lit(v))]), F.col("tier"))
    return (companies.select("company_id", "tax_id", F.col("name").alias("company_name"))
            .join(best, "company_id", "left")
            .select("company_id", "tax_id", "company_name", tier_name.alias("tier"),
                    F.col("tax_digits").alias("plan_tax_id"), F.col("sheet"), F.col("line_no"),
                    F.col("name").alias("plan_name"), "description", "billed_total", "all_lines"))


def tier_counts(matches: DataFrame) -> DataFrame:
    return matches.groupBy("tier").agg(F.count(F.lit(1)).alias("companies"))
