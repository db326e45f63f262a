"""What-if reports that apply alternative rules without affecting the filed declarations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from material_ledger.functions.components import is_matched, percentage_sum
from material_ledger.functions.labels import DECIMAL_FORMAT
from material_ledger.functions.text import clean_text
from material_ledger.functions.weights import (
    GRAMS,
    QUANTITY,
    capped_grams,
    to_centigrams,
    to_kilograms,
    round_line_weight,
    total_kilograms,
)
from material_ledger.operators import composition, declarations, properties
from material_ledger.operators.declarations import LINE_KEY
from material_ledger.plans.ledger import Ledger
from material_ledger.settings import DEFAULTS, Settings
from material_ledger.sources.scratch import materialize
from material_ledger.sources.tables import Source


def declaration_all_business_models(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum kilograms by business model, country and material for all in-scope articles.

    Unlike the two declarations, this includes matched articles from other business models.
    An article without a recognised material is reported at full weight under a null material.
    """
    ledger = Ledger(spark, source, settings)
    lines = declarations.material_lines(ledger.despatched(ledger.listed_articles))
    return lines.groupBy("business_model_desc", "country_code", "material").agg(
        F.count("*").alias("article_count"),
        total_kilograms("weight_cg").alias("weight_kg"),
    )


def declaration_label_fallback(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the matched declaration, falling back from label to general, then other materials."""
    ledger = Ledger(spark, source, settings)
    candidates = ledger.declarable_articles.join(
        ledger.materials, "article_id"
    ).selectExpr(
        "article_id",
        GRAMS,
        """
        posexplode(concat(array(composition_label, general_material), other_materials))
        AS (choice, text)
        """,
    )
    matched = composition.parse_composition(
        candidates.where("text IS NOT NULL"),
        ledger.lexicon,
        ["article_id", "choice"],
        "text",
    ).where(is_matched())
    first_match = (
        matched.groupBy("article_id")
        .agg(F.min_by(F.struct("choice", GRAMS, "mix"), "choice").alias("first"))
        .select("article_id", "first.*")
    )
    source_expr = (
        "CASE choice WHEN 0 THEN 'composition' WHEN 1 THEN 'general' ELSE 'other' END"
    )
    return declarations.material_lines(
        first_match.join(ledger.quantities, "article_id")
    ).select(
        *LINE_KEY,
        F.expr(source_expr).alias("label_source"),
        QUANTITY,
        to_kilograms("line_cg").alias("total_weight"),
    )


def declaration_rescaled(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the matched lines with each label rescaled to 100% to preserve article weight.

    If a label's percentages sum to 0, the weight is split equally among its materials.
    """
    rescaled = F.coalesce(
        F.try_divide(100 * F.col("percentage"), percentage_sum()), 100 / F.size("mix")
    )
    return (
        Ledger(spark, source, settings)
        .matched_lines.withColumn("rescaled_percentage", rescaled)
        .select(
            *LINE_KEY,
            F.col("percentage").alias("stated_percentage"),
            "rescaled_percentage",
            to_kilograms(to_centigrams("rescaled_percentage")).alias("weight_kg"),
        )
    )


def decimal_reading_impact(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare matched kilograms per country and material under default and decimal-aware parsing.

    The declaration parses ``97.5%`` as 975 and ``97,5%`` as 5. Both totals here are unrounded.
    """
    ledger = Ledger(spark, source, settings)
    labels = properties.get_raw_labels(
        ledger.tables["article_properties"], settings.label_code
    )
    articles = ledger.declarable_articles.join(labels, "article_id").select(
        "article_id",
        GRAMS,
        "raw_label",
        clean_text("raw_label").alias("composition_label"),
    )
    baseline = composition.parse_composition(articles, ledger.lexicon).selectExpr(
        "article_id", GRAMS, "raw_label", "mix AS declared_mix"
    )
    mix_versions = composition.parse_composition(
        baseline, ledger.lexicon, label="raw_label", notation=DECIMAL_FORMAT
    ).selectExpr(
        "article_id", GRAMS, "stack(2, false, declared_mix, true, mix) AS (is_new, mix)"
    )
    lines = declarations.material_lines(
        mix_versions.join(ledger.quantities, "article_id")
    )
    return (
        declarations.pair_line_versions(lines.where("report = 'matched'"), "weight_cg")
        .groupBy("country_code", "material")
        .agg(
            F.expr("count_if(old_cg IS DISTINCT FROM new_cg) AS changed_lines"),
            total_kilograms("old_cg").alias("declared_kg"),
            total_kilograms("new_cg").alias("decimal_kg"),
        )
    )


def weight_cap_impact(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each declared total with and without the unit weight cap."""
    cap_grams = settings.weight_cap_grams
    capped_line_cg = round_line_weight(to_centigrams(grams=capped_grams(cap_grams)))
    lines = Ledger(spark, source, settings).declared_lines
    return lines.groupBy("report", "country_code", "material").agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col(GRAMS) > cap_grams).alias("capped_lines"),
        total_kilograms("line_cg").alias("raw_weight_kg"),
        total_kilograms(capped_line_cg).alias("capped_weight_kg"),
    )


def estimate_unmatched_materials(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate each category's unmatched kilograms using the material mix of its matched lines.

    Only positive-weight lines contribute. A category without any falls back to the overall mix.
    """
    totals = materialize(
        Ledger(spark, source, settings)
        .declared_lines.where("report = 'unmatched' OR line_cg > 0")
        .groupBy("mcc_3_name", "country_code", "material")
        .agg(F.sum("line_cg").alias("weight_cg"))
    )
    matched = totals.where("material IS NOT NULL").withColumnRenamed(
        "mcc_3_name", "mix_of"
    )
    # In-scope category names are never null, so a null ``mix_of`` identifies the overall mix.
    mixes = (
        matched.groupingSets(
            [["mix_of", "material"], ["material"]], "mix_of", "material"
        )
        .agg(F.sum("weight_cg").alias("evidence_cg"))
        .withColumn(
            "mix_share",
            F.col("evidence_cg")
            / F.sum("evidence_cg").over(Window.partitionBy("mix_of")),
        )
    )
    has_category_mix = F.col("mcc_3_name").isin(matched.select("mix_of"))
    unmatched = totals.where("material IS NULL").select(
        "mcc_3_name",
        "country_code",
        "weight_cg",
        F.when(has_category_mix, F.col("mcc_3_name")).alias("takes_mix_of"),
    )
    return unmatched.join(mixes, F.expr("takes_mix_of <=> mix_of")).select(
        "mcc_3_name",
        "country_code",
        "material",
        F.expr("if(mix_of IS NULL, 'overall', 'category') AS basis"),
        "mix_share",
        to_kilograms(F.col("mix_share") * F.col("weight_cg")).alias("estimated_kg"),
    )
