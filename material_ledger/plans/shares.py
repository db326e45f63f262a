"""Breakdowns of despatched weight by material, category and blend."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from material_ledger.functions.components import is_matched
from material_ledger.functions.weights import (
    gross_centigrams,
    to_kilograms,
    total_kilograms,
)
from material_ledger.operators import allocation
from material_ledger.operators.allocation import SHARE_GROUP
from material_ledger.plans.ledger import Ledger
from material_ledger.settings import DEFAULTS, Settings
from material_ledger.sources.scratch import materialize
from material_ledger.sources.tables import Source

HIERARCHY = ("mcc_1_name", "mcc_2_name", "mcc_3_name")
MIN_SET_SUPPORT = Fraction(5, 1000)


def allocate_material_weight(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate each private-label article's despatched weight across its label components."""
    ledger = Ledger(spark, source, settings)
    return allocation.allocate_material_weight(
        ledger.despatched(ledger.own_articles)
    ).select(
        "article_id",
        "country_code",
        "component_index",
        "material",
        "percentage",
        to_kilograms("weight_cg").alias("material_weight_kg"),
    )


def material_weight_by_group(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum private-label kilograms per category group and material.

    Includes groups that are excluded from the share report.
    """
    weights = _compute_group_weights(Ledger(spark, source, settings))
    return allocation.flag_target_groups(weights, settings.target_materials).select(
        *SHARE_GROUP,
        "material",
        to_kilograms("weight_cg").alias("total_material_weight_kg"),
        "group_has_target",
    )


def groups_containing(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return kilograms per material for groups with a target material, regardless of total."""
    weights = _compute_group_weights(Ledger(spark, source, settings))
    return allocation.filter_target_groups(weights, settings.target_materials).select(
        *SHARE_GROUP,
        "material",
        to_kilograms("weight_cg").alias("total_material_weight_kg"),
    )


def material_share(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute material weight shares for each private-label category group with a target material.

    Countries are pooled and the scope lists don't apply. Returns can push a share outside 0-100.
    """
    ledger = Ledger(spark, source, settings)
    despatched = ledger.despatched_anywhere(ledger.own_articles)
    return allocation.build_share_report(despatched, settings.target_materials)


def category_material_rollup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up declared kilograms and shares per material to every merchandise hierarchy level."""
    lines = Ledger(spark, source, settings).matched_lines
    # Each article belongs to one leaf category, so distinct counts are additive, like weights.
    leaf_totals = lines.groupBy(*HIERARCHY, "material").agg(
        F.count_distinct("article_id").alias("articles"),
        F.sum("line_cg").alias("line_cg"),
    )
    grouping_sets = [
        [*HIERARCHY[:depth], "material"] for depth in range(len(HIERARCHY) + 1)
    ]
    subtotals = leaf_totals.groupingSets(grouping_sets, *HIERARCHY, "material").agg(
        (len(HIERARCHY) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("articles").alias("article_count"),
        F.sum("line_cg").alias("weight_cg"),
    )
    node_weight = F.sum("weight_cg").over(Window.partitionBy("depth", *HIERARCHY))
    return subtotals.withColumn("node_cg", node_weight).select(
        "depth",
        *HIERARCHY,
        "material",
        "article_count",
        to_kilograms("weight_cg").alias("total_weight"),
        F.expr("if(node_cg > 0, weight_cg / node_cg, NULL) AS share_of_node"),
    )


def blend_weights(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum despatched gross weight per normalized blend, across all business models."""
    ledger = Ledger(spark, source, settings)
    blends = ledger.compositions.selectExpr(
        "article_id",
        "composition_label",
        "sort_array(array_distinct(filter(components, c -> c.percentage > 0).material)) AS present",
    ).where("size(present) > 0")
    return (
        blends.join(ledger.pooled_quantities, "article_id")
        .join(ledger.articles, "article_id", "left")
        .groupBy(
            F.array_join("present", "+").alias("blend"),
            F.size("present").alias("material_count"),
        )
        .agg(
            F.count("*").alias("article_count"),
            F.count_distinct("composition_label").alias("label_count"),
            total_kilograms(gross_centigrams()).alias("gross_kg"),
        )
    )


def frequent_material_sets(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    min_support: Fraction = MIN_SET_SUPPORT,
) -> DataFrame:
    """Find sets of materials that co-occur in at least ``min_support`` of the parseable labels.

    ``lift`` is the ratio of observed support to the support expected if materials were independent.
    """
    matched = Ledger(spark, source, settings).compositions.where(is_matched())
    baskets = materialize(
        matched.selectExpr("array_distinct(components.material) AS items")
    )
    basket_count = max(baskets.count(), 1)
    # Subtract 0.5 from the minimum count so floating-point error can't shift the cutoff.
    threshold = (ceil(min_support * basket_count) - 0.5) / basket_count
    itemsets = FPGrowth(minSupport=threshold).fit(baskets).freqItemsets
    exploded_itemsets = itemsets.selectExpr(
        "array_join(sort_array(items), '+') AS materials",
        "size(items) AS set_size",
        "freq AS article_count",
        f"freq / {basket_count} AS support",
        "explode(items) AS material",
    )
    item_support = exploded_itemsets.where("set_size = 1").selectExpr(
        "material", "support AS own_support"
    )
    return (
        exploded_itemsets.where("set_size > 1")
        .join(item_support, "material")
        .groupBy("materials", "set_size", "article_count", "support")
        .agg((F.col("support") / F.product("own_support")).alias("lift"))
    )


def _compute_group_weights(ledger: Ledger) -> DataFrame:
    despatched = ledger.despatched_anywhere(ledger.own_articles)
    return allocation.sum_material_weight_by_group(
        allocation.allocate_material_weight(despatched)
    )
