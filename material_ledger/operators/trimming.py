"""Iterative outlier removal per group (sigma clipping), on a logarithmic scale.

One pass over the data aggregates each group into narrow log-scale bins, of which 64-bit values
can fill at most 44 * ``BINS_PER_UNIT``. Trimming then iterates on the bins for as long as the
bounds fall between bins. A bound inside a bin triggers another pass for that group, so the result
is exact, and most groups need a single pass instead of one per iteration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from material_ledger.sources.scratch import materialize

BINS_PER_UNIT = 2048
# A group that needs more iterations than this continues in the next pass.
STEPS_PER_PASS = 8

# Prevents floating-point error from dropping a value that lies exactly on a bound.
_TOLERANCE = 1e-9


def trim_outliers(
    df: DataFrame, key_col: str, value_col: str, num_stddevs: float
) -> DataFrame:
    """Remove values over ``num_stddevs`` standard deviations from the group mean until convergence.

    Keys must not be null and values must be positive. Returns one row per key with ``trims`` (the
    number of iterations that removed values), ``kept_count``, ``removed_count``, and the ``low``,
    ``high`` and ``geometric_mean`` of the retained values.
    """
    values_df = df.selectExpr(key_col, f"{value_col} AS value", f"ln({value_col}) AS x")
    remaining_df = values_df.selectExpr(
        "*", "0 AS trims", "CAST(NULL AS bigint) AS row_count"
    )
    converged_dfs = []
    while True:
        state_df = materialize(
            _trim_bins(_build_bins(remaining_df, key_col), key_col, num_stddevs)
        )
        converged_dfs.append(state_df.where("is_settled"))
        unconverged_df = state_df.where("NOT is_settled")
        if unconverged_df.isEmpty():
            break
        remaining_df = values_df.join(unconverged_df, key_col).where(
            "x BETWEEN lower AND upper"
        )
    return reduce(DataFrame.unionByName, converged_dfs).selectExpr(
        key_col,
        "trims",
        "n AS kept_count",
        "row_count - n AS removed_count",
        "low",
        "high",
        "exp(mean) AS geometric_mean",
    )


def _build_bins(remaining_df: DataFrame, key_col: str) -> DataFrame:
    """Return one row per group with its ``bins`` in ascending order."""
    # Clamp the mean to cancel the rounding error from summing many equal values.
    bin_stats_sql = """
        struct(
            min(value) AS low, max(value) AS high, min(x) AS start, max(x) AS end, count(*) AS n,
            least(greatest(avg(x), min(x)), max(x)) AS mean, var_pop(x) * count(*) AS squares
        ) AS bin
    """
    group_cols = [key_col, "trims", "row_count"]
    return (
        remaining_df.groupBy(*group_cols, F.floor(F.col("x") * BINS_PER_UNIT))
        .agg(F.expr(bin_stats_sql))
        .groupBy(*group_cols)
        .agg(
            F.sort_array(F.collect_list("bin")).alias("bins"), F.sum("bin.n").alias("n")
        )
        .withColumn("row_count", F.coalesce("row_count", "n"))
    )


def _trim_bins(binned_df: DataFrame, key_col: str, num_stddevs: float) -> DataFrame:
    """Trim each group until it converges, a bound splits a bin, or the step limit is reached."""
    initial_state = F.expr("""
        struct(
            bins, 0 AS trims, false AS is_settled, false AS splits_bin,
            struct(bins[0].start AS lower, element_at(bins, -1).end AS upper, 0L AS n, 0D AS mean)
                AS limits)
        """)

    def trim_once(state: Column, _: Column) -> Column:
        # Wrap the bounds in a one-element array so they are evaluated once, not once per bin.
        new_bounds = F.array(_compute_bounds(state, num_stddevs))
        next_state = F.transform(
            new_bounds, lambda bounds: _drop_outlier_bins(state, bounds)
        )[0]
        return F.when(state.is_settled | state.splits_bin, state).otherwise(next_state)

    steps = F.array_repeat(F.lit(0), STEPS_PER_PASS)
    trimmed_df = binned_df.withColumn(
        "state", F.aggregate(steps, initial_state, trim_once)
    )
    return trimmed_df.selectExpr(
        key_col,
        "trims + state.trims AS trims",
        "row_count",
        "state.is_settled",
        "state.limits.*",
        "array_min(state.bins.low) AS low",
        "array_max(state.bins.high) AS high",
    )


def _compute_bounds(state: Column, num_stddevs: float) -> Column:
    """Compute bounds from the remaining bins. Bounds never widen, so outliers stay excluded."""

    def moments_to_bounds(moments: Column) -> Column:
        max_deviation = num_stddevs * F.sqrt(moments.squares / moments.n) + _TOLERANCE
        return F.struct(
            F.greatest(state.limits.lower, moments.mean - max_deviation).alias("lower"),
            F.least(state.limits.upper, moments.mean + max_deviation).alias("upper"),
            moments.n.alias("n"),
            moments.mean.alias("mean"),
        )

    initial_moments = F.expr("struct(0L AS n, 0D AS mean, 0D AS squares)")
    return F.aggregate(state.bins, initial_moments, _merge_moments, moments_to_bounds)


def _merge_moments(one: Column, other: Column) -> Column:
    """Merge the count, mean and sum of squared deviations of two sets (Chan et al., 1979)."""
    delta = other.mean - one.mean
    weight = other.n / (one.n + other.n)
    return F.struct(
        (one.n + other.n).alias("n"),
        (one.mean + delta * weight).alias("mean"),
        (one.squares + other.squares + delta * delta * one.n * weight).alias("squares"),
    )


def _drop_outlier_bins(state: Column, bounds: Column) -> Column:
    """Return the state after dropping the bins that lie entirely outside the bounds."""

    def all_within_bounds(bins: Column) -> Column:
        return (bins[0].start >= bounds.lower) & (
            F.element_at(bins, -1).end <= bounds.upper
        )

    has_converged = all_within_bounds(state.bins)
    remaining_bins = F.filter(
        state.bins, lambda b: (b.end >= bounds.lower) & (b.start <= bounds.upper)
    )
    return F.struct(
        remaining_bins.alias("bins"),
        (state.trims + (~has_converged).cast("int")).alias("trims"),
        has_converged.alias("is_settled"),
        (~all_within_bounds(remaining_bins)).alias("splits_bin"),
        bounds.alias("limits"),
    )
