"""Forecast next year's declarable weight in kilograms, for budgeting.

Two years of history give each series only two observations per calendar month, too few to separate
seasonality from noise. The level is therefore estimated per series, while seasonality is pooled by
material and across all series, and growth is pooled by country. The facts are aggregated first, so
all windows run over one row per country, material and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from material_ledger.functions.weights import to_kilograms
from material_ledger.plans.ledger import Ledger
from material_ledger.plans.trends import SERIES_KEYS, build_monthly_series
from material_ledger.settings import DEFAULTS, Settings
from material_ledger.sources.tables import Source

# Cap on a month's ratio to its year's mean. Any excess is treated as a bulk order, not seasonality.
MAX_SEASONAL_RATIO = 3
# Weight of the global seasonal prior, as an equivalent number of observations of a material.
SEASONAL_PRIOR_WEIGHT = 4
# Damping exponent for last year's growth factor, and the cap applied to that factor before damping.
GROWTH_DAMPING = 0.5
MAX_GROWTH_FACTOR = 1.5


def forecast_material_weight(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast next year's kilograms per country, material and month as level * season * growth.

    The model is fitted on the reporting year and the previous year. Later facts are only used to
    populate ``actual_kg``.
    """
    year = settings.year
    ledger = Ledger(spark, source, settings.for_years(year - 1, year + 1))
    monthly_series = build_monthly_series(ledger).withColumn(
        "is_history", F.year("month_start") <= year
    )

    series_window = Window.partitionBy(*SERIES_KEYS)
    ordered_window = series_window.orderBy("month_start")
    last_level = F.lag("level", 12).over(ordered_window)
    baseline_level = F.lag(F.expr("if(say = 1, level, NULL)"), 24).over(ordered_window)
    forecast_months = (
        _with_seasonality(_with_level(monthly_series))
        .withColumns(
            {
                "last_year_cg": F.lag("weight_cg", 12).over(ordered_window),
                "last_level": last_level,
                "own_growth": last_level / baseline_level,
                "has_history": F.expr("bool_or(has_facts AND is_history)").over(
                    series_window
                ),
            }
        )
        .where("has_history AND NOT is_history")
    )
    return forecast_months.select(
        *SERIES_KEYS,
        "month_start",
        to_kilograms("last_year_cg").alias("last_year_kg"),
        to_kilograms("weight_cg").alias("actual_kg"),
        to_kilograms(F.col("last_level") * F.col("season") * _estimate_growth()).alias(
            "forecast_kg"
        ),
    )


def _with_level(monthly_series: DataFrame) -> DataFrame:
    """Add each year's monthly mean (``level``) and its weight in the seasonal estimate (``say``).

    ``say`` is 1 for a historical year with positive ``weight_cg`` in every month, and drops steeply
    for each month without it.
    """
    year_window = Window.partitionBy(*SERIES_KEYS, F.year("month_start"))
    return monthly_series.withColumns(
        {
            "level": F.expr("avg(greatest(weight_cg, 0))").over(year_window),
            "say": F.expr("avg(int(is_history AND weight_cg > 0))").over(year_window)
            ** 4,
        }
    )


def _with_seasonality(monthly_series: DataFrame) -> DataFrame:
    """Add ``season``: the material's seasonal index, a month's typical ratio to the year's level."""
    ratio = _clamp(
        F.zeroifnull(F.try_divide("weight_cg", "level")), 0, MAX_SEASONAL_RATIO
    )

    def shrink_to_prior(window: WindowSpec, prior: Column, prior_weight: int) -> Column:
        weighted_sum = F.sum(F.col("say") * ratio).over(window)
        return (weighted_sum + prior_weight * prior) / (
            F.sum("say").over(window) + prior_weight
        )

    month_window = Window.partitionBy(F.month("month_start"))
    material_month_window = Window.partitionBy(F.month("month_start"), "material")
    return monthly_series.withColumn(
        "common_season", shrink_to_prior(month_window, F.lit(1), 1)
    ).withColumn(
        "season",
        shrink_to_prior(
            material_month_window, F.col("common_season"), SEASONAL_PRIOR_WEIGHT
        ),
    )


def _estimate_growth() -> Column:
    """Return the damped median growth per country, using series with a complete first year."""
    median = F.median("own_growth").over(Window.partitionBy("country_code"))
    clamped_growth = _clamp(
        F.coalesce(median, F.lit(1)), 1 / MAX_GROWTH_FACTOR, MAX_GROWTH_FACTOR
    )
    return clamped_growth**GROWTH_DAMPING


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
