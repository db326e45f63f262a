"""Allocate despatched weight to materials and compute material shares per category group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from material_ledger.functions.weights import to_centigrams, to_kilograms

SHARE_GROUP = ("mcc_1_name", "bss_2_name")


def has_business_model(model: str) -> Column:
    """Check whether the business model matches exactly, including case and whitespace."""
    return F.col("business_model_desc") == model


def filter_business_model(df: DataFrame, model: str) -> DataFrame:
    """Filter rows to the given business model."""
    return df.where(has_business_model(model))


def allocate_material_weight(despatched: DataFrame) -> DataFrame:
    """Explode ``components`` and compute each one's ``weight_cg`` from weight and quantity."""
    return (
        despatched.selectExpr(
            "*", "posexplode(components) AS (component_index, component)"
        )
        .selectExpr("*", "component.material", "component.percentage")
        .select("*", to_centigrams().alias("weight_cg"))
        .drop("component")
    )


def sum_material_weight_by_group(
    allocated: DataFrame, keys: Sequence[str] = SHARE_GROUP
) -> DataFrame:
    """Sum ``weight_cg`` per group and material, without rounding."""
    return allocated.groupBy(*keys, "material").agg(
        F.sum("weight_cg").alias("weight_cg")
    )


def flag_target_groups(
    weights: DataFrame, targets: Sequence[str], keys: Sequence[str] = SHARE_GROUP
) -> DataFrame:
    """Add ``group_has_target``: true if the group has no null keys and contains a target material.

    Each window partition has at most one row per material in the vocabulary.
    """
    has_target = F.bool_or(F.col("material").isin(*targets)).over(
        Window.partitionBy(*keys)
    )
    keys_not_null = F.expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    return weights.withColumn("group_has_target", keys_not_null & has_target)


def filter_target_groups(
    weights: DataFrame, targets: Sequence[str], keys: Sequence[str] = SHARE_GROUP
) -> DataFrame:
    """Keep all rows of the groups that contain a target material, even one weighing 0 kg."""
    flagged = flag_target_groups(weights, targets, keys)
    return flagged.where("group_has_target").drop("group_has_target")


def material_share(weights: DataFrame, keys: Sequence[str] = SHARE_GROUP) -> DataFrame:
    """Compute each material's share of its group, largest first, for groups with positive weight."""
    # Round in hundredths of a percent so that halfway values stay exact.
    share = F.expr("round(try_divide(10000 * weight_cg, group_cg)) / 100")
    return (
        weights.withColumn(
            "group_cg", F.sum("weight_cg").over(Window.partitionBy(*keys))
        )
        .where("group_cg > 0")
        .select(
            *keys,
            "material",
            share.alias("material_share_percentage"),
            to_kilograms("weight_cg").alias("total_material_weight_kg"),
            to_kilograms("group_cg").alias("total_bss2_weight_kg"),
        )
        .orderBy(*keys, F.desc("material_share_percentage"), "material")
    )


def build_share_report(despatched: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Report the material shares of every category group that contains a target material."""
    weights = sum_material_weight_by_group(allocate_material_weight(despatched))
    return material_share(filter_target_groups(weights, targets))
