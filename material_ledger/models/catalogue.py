"""Predict missing catalogue attributes: main materials, unit weights and categories.

Every article gets a prediction. About 20% of labelled articles are excluded from training and
marked ``held_out``, so each result can also be used to evaluate its model.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from material_ledger.functions.components import main_material
from material_ledger.functions.lists import is_in_list
from material_ledger.functions.weights import GRAMS, has_plausible_weight
from material_ledger.models import learning
from material_ledger.models.learning import value_tokens, word_tokens
from material_ledger.operators import properties
from material_ledger.plans.ledger import Ledger
from material_ledger.settings import DEFAULTS, Settings
from material_ledger.sources.scratch import materialize
from material_ledger.sources.tables import Source

# A recorded weight that differs from its prediction by more than this factor is probably wrong.
SUSPECT_WEIGHT_FACTOR = 1.5


def predict_main_material(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each article's main material from its description and general material.

    The composition label provides the ground truth and is never used as a feature.
    """
    ledger = Ledger(spark, source, settings)
    general_materials = properties.get_min_texts(
        ledger.tables["article_properties"], settings.general_code, "general"
    )
    articles = ledger.tables["articles"].join(ledger.compositions, "article_id", "left")
    examples = _build_examples(
        articles.join(general_materials, "article_id", "left"),
        main_material(),
        value_tokens("general"),
    )
    return learning.classify(examples, "actual", smoothing=0.2).selectExpr(
        "article_id",
        "actual AS actual_material",
        "held_out",
        "predicted AS predicted_material",
        "confidence",
    )


def predict_article_weight(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each article's unit weight from its description, product type and categories.

    The model is log-linear, so a token such as the 3 in "set van 3" has a multiplicative effect.
    """
    max_grams = settings.weight_cap_grams
    examples = _build_examples(
        Ledger(spark, source, settings).tables["articles"],
        F.when(has_plausible_weight(max_grams), F.col(GRAMS)),
        value_tokens("mcc_1_name", "mcc_2_name", "mcc_3_name", "bss_2_name"),
    )
    predictions = learning.regress(
        examples.withColumn("log_grams", F.ln("actual")),
        "log_grams",
        log(SUSPECT_WEIGHT_FACTOR),
    )
    return predictions.selectExpr(
        "article_id",
        "actual AS actual_grams",
        "held_out",
        f"CASE WHEN predicted < 0 THEN 1 WHEN predicted > ln({max_grams}) THEN {max_grams} "
        "ELSE exp(predicted) END AS predicted_grams",
    )


def predict_missing_category(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each article's category and flag whether that category must be declared.

    Articles without a category are silently excluded from both declarations.
    """
    ledger = Ledger(spark, source, settings)
    examples = _build_examples(
        ledger.tables["articles"],
        F.col("mcc_3_name"),
        value_tokens("mcc_1_name", "mcc_2_name", "bss_2_name"),
    )
    return learning.classify(examples, "actual", smoothing=0.02).select(
        "article_id",
        F.col("actual").alias("actual_category"),
        "held_out",
        F.col("predicted").alias("predicted_category"),
        is_in_list("predicted", ledger.listed_categories).alias("predicted_listed"),
    )


def _build_examples(
    articles: DataFrame, label: Column, attribute_tokens: Column
) -> DataFrame:
    """Build article features and labels, materialized because training scans them repeatedly."""
    # Drop brand tokens: they carry little signal and their high cardinality encourages overfitting.
    description_tokens = F.array_except(
        word_tokens("article_desc"), word_tokens("brand_name")
    )
    return materialize(
        articles.withColumn("actual", label).select(
            "article_id",
            "actual",
            (F.col("actual").isNotNull() & learning.is_held_out("article_id")).alias(
                "held_out"
            ),
            F.concat(attribute_tokens, description_tokens).alias("tokens"),
        )
    )
