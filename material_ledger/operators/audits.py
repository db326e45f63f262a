"""Audit reports and control counts over the parsed base table, used to validate a run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from material_ledger.functions.components import format_components, is_matched
from material_ledger.functions.weights import GRAMS, QUANTITY
from material_ledger.operators.allocation import has_business_model


def matched_audit(matched: DataFrame) -> DataFrame:
    """List each label with its parsed components; ``edge_case_flag`` marks alias usage."""
    return matched.select(
        "article_id",
        "mcc_1_name",
        "composition_label",
        format_components().alias("components"),
        F.expr("if(alias_used, 'Yes', 'No') AS edge_case_flag"),
        "bss_2_name",
    )


def unmatched_audit(unmatched: DataFrame) -> DataFrame:
    """Select the columns needed to investigate missing or unparseable labels and their impact."""
    return unmatched.select(
        "article_id",
        "composition_label",
        "mcc_1_name",
        "mcc_2_name",
        "preferred_supplier_name",
        QUANTITY,
        "business_model_desc",
        GRAMS,
    )


def control_counts(parsed_base: DataFrame, business_model: str) -> DataFrame:
    """Compute one row of control counts in a single pass over the base table."""
    matched = is_matched()
    return parsed_base.agg(
        F.count("*").alias("base_rows"),
        F.count_if(matched).alias("matched_rows"),
        F.count_if(~matched).alias("unmatched_rows"),
        F.count_if("alias_used").alias("edge_case_flag_count"),
        F.count_if(matched & has_business_model(business_model)).alias(
            "private_label_rows"
        ),
    )


def count_alias_usage(parsed_base: DataFrame) -> DataFrame:
    """Count the base rows, matched or not, whose label uses an alias."""
    return parsed_base.where("alias_used").agg(
        F.count("*").alias("edge_case_flag_count")
    )
