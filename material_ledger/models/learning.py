"""Train and apply models on rows whose features are an array of ``tokens``.

No row, token or class is dropped, however rare. The classifier's parameters are stored in a table
that is joined to the input rows, and the regression hashes tokens into a fixed number of features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from material_ledger.functions.lists import nested_literal
from material_ledger.functions.text import fold_to_ascii
from material_ledger.operators.lookup import Lookup
from material_ledger.sources.scratch import materialize

HOLDOUT_FRACTION = 0.2
NUM_HASHED_FEATURES = 2**16
# Maximum total number of scores in the broadcast vectors of the most common tokens.
MAX_BROADCAST_SCORES = 2**20

# Added to every row. Its score vector holds the class priors.
_BIAS_TOKEN = ""


def is_held_out(key: str) -> Column:
    """Assign about 20% of keys to the holdout set, by hash so that the split is deterministic."""
    return F.xxhash64(key, F.lit("held out")) / 2.0**64 + 0.5 < HOLDOUT_FRACTION


def value_tokens(*columns: str) -> Column:
    """Build a ``name=value`` token per non-null column, with the value trimmed and lower-cased."""
    tokens_sql = ", ".join(
        f"concat('{name}=', lower(trim({name})))" for name in columns
    )
    return F.expr(f"array_compact(array({tokens_sql}))")


def word_tokens(text: str) -> Column:
    """Tokenise a text column into its distinct words and numbers."""
    words = F.regexp_extract_all(
        F.lower(fold_to_ascii(text)), F.lit("[a-z]+|[0-9]+"), 0
    )
    return F.coalesce(F.array_distinct(words), F.array())


@dataclass(frozen=True)
class NaiveBayesClassifier:
    """Naive Bayes classifier stored as one sparse score vector per token, indexed by ``classes``.

    A token's frequency in a class is smoothed by interpolating with its overall frequency. The
    token then contributes equally to every class it was never seen with, so those entries can be
    omitted. A row's log odds are the sum of its tokens' vectors. Vectors of ``common`` tokens are
    large and widely used, so they are broadcast rather than shuffled; vectors of ``rare`` tokens
    are small.
    """

    classes: list[str]
    common: DataFrame
    rare: Lookup

    @classmethod
    def fit(
        cls, training: DataFrame, target: str, smoothing: float
    ) -> NaiveBayesClassifier | None:
        """Fit a model predicting ``target`` from ``tokens``, or return ``None`` for empty input.

        ``smoothing``, between 0 and 1, is the interpolation weight of the overall token frequency.
        """
        counts = materialize(
            training.select(F.col(target).alias("class"), _explode_tokens())
            .groupBy("token", "class")
            .count()
        )
        # Each class is one vector dimension. Prediction ties resolve to the first class.
        class_counts = (
            counts.where(F.col("token") == _BIAS_TOKEN)
            .select("class", "count")
            .collect()
        )
        if not class_counts:
            return None
        classes, class_sizes = map(list, zip(*sorted(class_counts, reverse=True)))
        class_index = (
            F.array_position(
                nested_literal(classes, "array<string>"), F.col("class")
            ).cast("int")
            - 1
        )
        indexed_counts = counts.withColumn("place", class_index)

        # Each window partition has at most one row per class.
        overall_freq = F.sum("count").over(Window.partitionBy("token")) / sum(
            class_sizes
        )
        class_freq = (
            F.col("count") / nested_literal(class_sizes, "array<long>")[F.col("place")]
        )
        score = F.when(F.col("token") == _BIAS_TOKEN, F.ln("count")).otherwise(
            F.log1p((1 / smoothing - 1) * class_freq / overall_freq)
        )
        entries = F.sort_array(F.collect_list(F.struct("place", "score")))
        vectors = materialize(
            indexed_counts.withColumn("score", score)
            .groupBy("token")
            .agg(
                _sparse_vector(len(classes), entries["place"], entries["score"]).alias(
                    "scores"
                ),
                F.expr("double(sum(count)) * count(*) AS traffic"),
            )
        )
        ranked_vectors = vectors.orderBy(F.desc("traffic"), "token").select(
            "token", "scores"
        )
        common = materialize(
            ranked_vectors.limit(MAX_BROADCAST_SCORES // max(len(classes), 32))
        )
        rare = vectors.join(F.broadcast(common), "token", "anti").select(
            "token", "scores"
        )
        return cls(classes, common, Lookup.of(rare, "token"))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the most likely class as ``predicted`` and its probability as ``confidence``."""
        class_index = F.expr("int(array_position(log_odds, top)) - 1")
        predictions = self._posteriors(rows).select(
            "profile",
            nested_literal(self.classes, "array<string>")[class_index].alias(
                "predicted"
            ),
            F.expr("1 / total AS confidence"),
        )
        return Lookup.of(predictions, "profile").onto(
            _with_tokens_hash(rows), F.struct(*rows.columns)
        )

    def mean_probabilities(self, rows: DataFrame, key: str) -> DataFrame:
        """Return a ``probabilities`` map per key, from class to mean probability over its rows."""
        probability_vector = array_to_vector(
            F.expr("transform(log_odds, odds -> exp(odds - top) / total)")
        )
        posteriors = self._posteriors(rows).select(
            "profile", probability_vector.alias("shares")
        )
        profile_counts = _with_tokens_hash(rows).groupBy(key, "profile").count()
        means = vector_to_array(
            Summarizer.mean(F.col("shares"), F.col("count").cast("double"))
        )
        probabilities = F.map_from_arrays(
            nested_literal(self.classes, "array<string>"), means
        )
        weighted_posteriors = Lookup.of(posteriors, "profile").onto(profile_counts, key)
        return weighted_posteriors.groupBy(key).agg(
            probabilities.alias("probabilities")
        )

    def _posteriors(self, rows: DataFrame) -> DataFrame:
        """Compute ``log_odds`` for each distinct token set.

        ``top`` is their maximum, and ``total`` is the softmax denominator after subtracting it.
        """
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        tokens = _with_tokens_hash(rows.select("tokens").distinct()).select(
            "profile", _explode_tokens()
        )
        # Repartition explicitly: Spark sizes tasks by input, but each narrow row gains a full vector.
        with_rare_scores = self.rare.onto(tokens, "profile").repartition(
            num_partitions, "profile"
        )
        scored = with_rare_scores.join(
            F.broadcast(self.common.toDF("token", "common")), "token", "left"
        )
        log_odds = vector_to_array(Summarizer.sum(F.coalesce("common", "scores")))
        return (
            scored.where("common IS NOT NULL OR scores IS NOT NULL")
            .groupBy("profile")
            .agg(log_odds.alias("log_odds"))
            .withColumn("top", F.array_max("log_odds"))
            .withColumn(
                "total",
                F.expr("aggregate(log_odds, 0D, (sum, x) -> sum + exp(x - top))"),
            )
        )


def classify(rows: DataFrame, target: str, smoothing: float) -> DataFrame:
    """Train on rows that have a target and aren't ``held_out``, then predict for all rows."""
    training = rows.where(f"{target} IS NOT NULL AND NOT held_out")
    if classifier := NaiveBayesClassifier.fit(training, target, smoothing):
        return classifier.predict(rows)
    return rows.selectExpr(
        "*", "string(NULL) AS predicted", "double(NULL) AS confidence"
    )


def regress(rows: DataFrame, target: str, gross_error: float) -> DataFrame:
    """Fit ridge regression on rows with a target that aren't ``held_out``, and add ``predicted``.

    A second fit downweights rows whose absolute residual in the first fit exceeds ``gross_error``,
    so that incorrect targets don't bias the model.
    """
    training = rows.where(f"{target} IS NOT NULL AND NOT held_out")
    training_count = training.count()
    if training_count == 0:
        return rows.selectExpr("*", "double(NULL) AS predicted")
    vectorizer = HashingTF(
        numFeatures=NUM_HASHED_FEATURES, inputCol="tokens", outputCol="features"
    )
    examples = vectorizer.transform(training)
    ridge = LinearRegression(
        labelCol=target,
        predictionCol="predicted",
        regParam=1 / training_count,
        standardization=False,
        solver="l-bfgs",
        maxIter=25,
    )
    sample_weight = F.expr(
        f"pow({gross_error} / greatest(abs({target} - predicted), {gross_error}), 2)"
    )
    weighted = (
        ridge.fit(examples)
        .transform(examples)
        .withColumn("trust", sample_weight)
        .drop("predicted")
    )
    return (
        ridge.setWeightCol("trust").fit(weighted).transform(vectorizer.transform(rows))
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse ML vector via JSON, since Spark has no function to build one from columns."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector_struct = F.struct(*(column.alias(name) for name, column in fields.items()))
    return F.from_json(F.to_json(F.array(vector_struct)), ArrayType(VectorUDT()))[0]


def _explode_tokens() -> Column:
    return F.explode(F.array_union("tokens", F.lit([_BIAS_TOKEN]))).alias("token")


def _with_tokens_hash(rows: DataFrame) -> DataFrame:
    return rows.withColumn("profile", F.xxhash64("tokens"))
