"""Predict which material an unknown label term refers to.

A context score and a spelling score are multiplied. The context score comes from a classifier
trained on the percentage, neighbouring materials and article category of recognised label parts,
so a trade name that always makes up 3 percent of cotton socks is likely to be elastane. The
spelling score comes from fuzzy matching the term and each of its words against known spellings.

Not every term maps to a single material. Terms that name several materials, or none, are flagged
instead, since using them as aliases would make the declaration incorrect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from material_ledger.models import learning
from material_ledger.models.learning import NaiveBayesClassifier, value_tokens
from material_ledger.operators import composition, properties, spelling
from material_ledger.plans.ledger import Ledger
from material_ledger.settings import DEFAULTS, Settings
from material_ledger.sources.scratch import materialize
from material_ledger.sources.tables import Source

# Multiplier on a material's odds for an exact word match; fuzzy matches get a smaller boost.
SPELLING_ODDS = 5000
# Added to each context probability so that context alone never rules out a material.
CONTEXT_FLOOR = 0.002
# Minimum fraction of a term's occurrences with a stated percentage or a recognised neighbour.
# Below this, a term with no spelling match is flagged as junk.
MIN_SHARE_IN_BLENDS = 0.2

_EMPTY_EVIDENCE_SQL = "CAST(map() AS map<string, double>)"


def learn_term_materials(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the most likely material for each unknown term, with a ``confidence`` from 0 to 1.

    ``basis`` is ``spelling`` if a similar spelling supports the prediction, otherwise ``context``.
    About 20% of aliases are ``held_out``: excluded from training and predicted like unknown terms.
    Their ``actual_material`` can be used to measure accuracy.

    No material is predicted in two cases. ``basis`` is ``several_materials`` if the term's words
    name more than one material, and ``junk`` if it has no words, or if neither its spelling nor its
    usage suggests a material.
    """
    ledger = Ledger(spark, source, settings)
    parts = materialize(_build_context_features(ledger))
    parts_to_predict = parts.where("actual_material IS NULL OR held_out")
    terms = materialize(
        parts_to_predict.groupBy("term", "actual_material", "held_out").agg(
            F.count_distinct("article_id").alias("article_count"),
            F.avg(F.col("in_blend").cast("int")).alias("share_in_blends"),
        )
    )
    evidence = terms.join(
        _score_spelling_similarity(terms, ledger.lexicon.spellings()), "term", "left"
    )
    training = parts.where("actual_material IS NOT NULL AND NOT held_out")
    if classifier := NaiveBayesClassifier.fit(
        training, "actual_material", smoothing=0.05
    ):
        evidence = evidence.join(
            classifier.mean_probabilities(parts_to_predict, "term"), "term"
        )
    else:
        evidence = evidence.withColumn("probabilities", F.expr(_EMPTY_EVIDENCE_SQL))

    scores_sql = f"""
        map_values(map_zip_with(probabilities, coalesce(likenesses, {_EMPTY_EVIDENCE_SQL}),
            (material, probability, likeness) -> struct(
                (coalesce(probability, 0) + {CONTEXT_FLOOR}D)
                    * pow({SPELLING_ODDS}, coalesce(likeness, 0)) AS score,
                material AS material,
                if(likeness IS NULL, 'context', 'spelling') AS basis)))
    """
    rejection_reason_sql = f"""
        CASE WHEN materials_named > 1 THEN 'several_materials'
             WHEN NOT term RLIKE '[A-Za-z]{{2}}' THEN 'junk'
             WHEN likenesses IS NULL AND share_in_blends < {MIN_SHARE_IN_BLENDS} THEN 'junk' END
    """
    confidence_sql = (
        "array_max(scores.score) / aggregate(scores.score, 0D, (a, b) -> a + b)"
    )
    scored = evidence.withColumns(
        {"scores": F.expr(scores_sql), "objection": F.expr(rejection_reason_sql)}
    )
    return scored.selectExpr(
        "term",
        "article_count",
        "actual_material",
        "held_out",
        "if(objection IS NULL, array_max(scores).material, NULL) AS predicted_material",
        f"if(objection IS NULL, {confidence_sql}, NULL) AS confidence",
        "coalesce(objection, array_max(scores).basis) AS basis",
    )


def _build_context_features(ledger: Ledger) -> DataFrame:
    """Build context ``tokens`` for each label part with a term, excluding the term itself."""
    label_window = Window.partitionBy("article_id")
    general_texts = properties.get_min_texts(
        ledger.tables["article_properties"], ledger.settings.general_code, "general"
    )
    parts = (
        ledger.lexicon.resolve(composition.extract_label_terms(ledger.labels))
        .withColumn("actual_material", F.expr("if(is_known, material, NULL)"))
        .withColumns(
            {
                "is_main": F.col("percentage")
                == F.max("percentage").over(label_window),
                "before": F.lag("actual_material", 1, "nothing").over(
                    label_window.orderBy("part_index")
                ),
                "after": F.lead("actual_material", 1, "nothing").over(
                    label_window.orderBy("part_index")
                ),
            }
        )
        .where("term != ''")
        .join(ledger.articles, "article_id", "left")
        .join(general_texts, "article_id", "left")
        .selectExpr(
            "*",
            "floor(sqrt(percentage)) AS share_band",
            "if(is_main, general, NULL) AS general_if_main",
            "concat(is_main, ' ', mcc_2_name) AS role_in_category",
        )
    )
    tokens = value_tokens(
        "share_band", "before", "after", "general_if_main", "role_in_category"
    )
    return parts.select(
        "article_id",
        "term",
        "actual_material",
        _is_held_out_spelling("term", "actual_material").alias("held_out"),
        F.expr(
            "(stated IS NOT NULL OR before != 'nothing' OR after != 'nothing') IS TRUE"
        ).alias("in_blend"),
        tokens.alias("tokens"),
    )


def _score_spelling_similarity(terms: DataFrame, spellings: DataFrame) -> DataFrame:
    """Fuzzy match each term and its words against the known spellings.

    ``likenesses`` maps each material to its best similarity, up to 1. Individual words are more
    likely to match by chance, so their errors are penalised more heavily. ``materials_named``
    counts the materials that are the closest match for some word, within one error, or is 1 if the
    whole term matches a spelling.
    """
    words_sql = "regexp_extract_all(term, '[a-z]{3,}', 0)"
    search_texts = terms.selectExpr(
        "term", f"explode(array_union(array(term), {words_sql})) AS text"
    )
    # A transposition has an edit distance of two but counts as a single typo.
    errors_sql = "distance / if(sort_array(split(text, '')) = sort_array(split(spelling, '')), 2, 1)"
    training_spellings = spellings.where(~_is_held_out_spelling("spelling", "material"))
    best_match = F.min(F.struct("errors", "material")).over(
        Window.partitionBy("term", "text")
    )
    return (
        spelling.find_spelling_candidates(search_texts, "text", training_spellings)
        .withColumn("errors", F.expr(errors_sql))
        .withColumn("nearest", best_match["material"])
        .groupBy("term", "material")
        .agg(
            F.expr(
                "max(pow(1 - errors / length(text), if(text = term, 1, 3))) AS likeness"
            ),
            F.expr(
                "bool_or(material = nearest AND errors <= int(length(text) > 4)) AS is_named"
            ),
            F.expr("bool_or(text = term) AS is_whole"),
        )
        .groupBy("term")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(material, likeness))) AS likenesses"
            ),
            F.expr("if(bool_or(is_whole), 1, count_if(is_named)) AS materials_named"),
        )
    )


def _is_held_out_spelling(term: str, material: str) -> Column:
    """Check whether a known spelling is held out. Canonical material names are never held out."""
    return F.expr(f"coalesce({term} != {material}, false)") & learning.is_held_out(term)
