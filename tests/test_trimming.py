"""Binned outlier trimming matches a reference implementation that uses the raw values."""

from __future__ import annotations

import math
import random
from statistics import fmean, geometric_mean, pstdev

import pyarrow as pa

from material_ledger.operators.trimming import trim_outliers
from tests.compare import assert_rows


def reference_trim_outliers(values: list[int]) -> tuple:
    inliers, passes = values, 0
    while True:
        logs = [math.log(value) for value in inliers]
        mean, threshold = fmean(logs), 3 * pstdev(logs) + 1e-9
        filtered = [
            value for value, log in zip(inliers, logs) if abs(log - mean) <= threshold
        ]
        if len(filtered) == len(inliers):
            outlier_count = len(values) - len(inliers)
            return (
                passes,
                len(inliers),
                outlier_count,
                min(inliers),
                max(inliers),
                geometric_mean(inliers),
            )
        inliers, passes = filtered, passes + 1


def test_trim_outliers_matches_reference(spark):
    rng = random.Random(5)
    groups = {
        "single": [7],
        "all equal": [123] * 1000,
        "exactly on the limit": [250_000] * 9 + [250_001],
        "just beyond the limit": [250_000] * 10 + [250_001],
        "one at a time": [10**6] * 12
        + [round(10**6 * math.exp(25 / 4**i)) for i in range(9)],
        "limits inside bins": [round(rng.gauss(10**7, 5000)) for _ in range(2000)],
        "wide": [math.ceil(rng.lognormvariate(5, 1)) for _ in range(3000)] + [2**62],
    }
    rows = [
        {"name": name, "grams": value}
        for name, values in groups.items()
        for value in values
    ]
    actual_df = trim_outliers(
        spark.createDataFrame(pa.Table.from_pylist(rows)), "name", "grams", 3
    )
    expected = {
        name: reference_trim_outliers(values) for name, values in groups.items()
    }
    assert expected["one at a time"][0] == 9
    assert_rows(actual_df, [(name, *stats) for name, stats in expected.items()])
