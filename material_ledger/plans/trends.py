"""Monthly and year-over-year trends in declarable weight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from material_ledger.functions.weights import QUANTITY, to_centigrams, to_kilograms
from material_ledger.operators import declarations, volumes
from material_ledger.plans.ledger import Ledger
from material_ledger.settings import DEFAULTS, Settings
from material_ledger.sources.tables import Source

SERIES_KEYS = ("country_code", "material")


def monthly_material_weight(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum declarable kilograms per country, material and month, with a running total."""
    ytd_window = Window.partitionBy(*SERIES_KEYS).orderBy("month_start")
    return build_monthly_series(Ledger(spark, source, settings)).select(
        *SERIES_KEYS,
        "month_start",
        to_kilograms("weight_cg").alias("weight_kg"),
        to_kilograms(F.sum("weight_cg").over(ytd_window)).alias("year_to_date_kg"),
    )


def year_over_year_materials(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare declarable kilograms per department and material with the previous calendar year.

    ``new_article_kg`` is the weight from articles with no fact rows in the previous year.
    """
    year = settings.year
    ledger = Ledger(spark, source, settings.for_years(year - 1, year))
    sum_units = f"sum(coalesce({QUANTITY}, 0))"
    quantities = ledger.facts.groupBy("article_id").agg(
        F.expr(
            f"{sum_units} FILTER (WHERE date_date < make_date({year}, 1, 1)) AS units_before"
        ),
        F.expr(
            f"{sum_units} FILTER (WHERE date_date >= make_date({year}, 1, 1)) AS units_now"
        ),
    )
    new_article_units = F.expr("if(units_before IS NULL, units_now, 0)")
    totals = (
        ledger.with_compositions(ledger.declarable_articles)
        .join(quantities, "article_id")
        .selectExpr("*", "inline(components)")
        .groupBy("mcc_1_name", "material")
        .agg(
            F.sum(to_centigrams(quantity="units_before")).alias("before_cg"),
            F.sum(to_centigrams(quantity="units_now")).alias("now_cg"),
            F.sum(to_centigrams(quantity=new_article_units)).alias("new_cg"),
        )
    )
    pct_change = F.expr(
        "if(before_cg > 0, 100 * (now_cg - before_cg) / before_cg, NULL)"
    )
    return totals.select(
        "mcc_1_name",
        "material",
        to_kilograms("before_cg").alias(f"kg_{year - 1}"),
        to_kilograms("now_cg").alias(f"kg_{year}"),
        pct_change.alias("change_percentage"),
        to_kilograms("new_cg").alias("new_article_kg"),
    )


def build_monthly_series(ledger: Ledger) -> DataFrame:
    """Return unrounded ``weight_cg`` per country and material for every month in the period.

    ``has_facts`` distinguishes zero-filled months from months whose rows sum to zero.
    """
    quantities = volumes.net_quantities(
        ledger.facts, "country_code", volumes.month_start()
    )
    despatched = ledger.with_compositions(ledger.declarable_articles).join(
        quantities, "article_id"
    )
    monthly_weights = (
        declarations.matched_lines(despatched)
        .groupBy(*SERIES_KEYS, "month_start")
        .agg(F.sum("weight_cg").alias("weight_cg"))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(month_start, weight_cg))) AS by_month"
            )
        )
    )
    start_date = ledger.settings.period_start.replace(day=1)
    end_date = ledger.settings.period_end
    months = F.sequence(F.lit(start_date), F.lit(end_date), F.expr("INTERVAL 1 MONTH"))
    return monthly_weights.withColumn("month_start", F.explode(months)).selectExpr(
        *SERIES_KEYS,
        "month_start",
        "coalesce(try_element_at(by_month, month_start), 0) AS weight_cg",
        "map_contains_key(by_month, month_start) AS has_facts",
    )
