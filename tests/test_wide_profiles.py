"""Profiles worked out by hand or with numpy, on small and on wide tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from geoenrich.operators import profiling


def test_quartiles_between_estimates(spark):
    """Enough rows for estimates to be inexact, with one value on a third of them, gaps and both infinities' neighbours."""
    random = np.random.default_rng(5)
    columns = {
        "a": random.normal(size=60_000), "b": np.where(random.random(60_000) < 0.34, 7.0, random.exponential(1e6, 60_000)),
        "c": np.where(np.arange(60_000) < 15_000, -1e300, 1e300), "d": np.full(60_000, np.nan)}
    df = spark.createDataFrame(pd.DataFrame(columns)).repartition(7)
    for row in profiling.describe_numeric(df).collect():
        values = columns[row["column_name"]]
        if row["column_name"] == "d":
            assert row["count"] == 0 and row["q50"] is None and row["mean"] is None
        else:
            assert [row["q25"], row["q50"], row["q75"]] == pytest.approx(np.quantile(values, [0.25, 0.5, 0.75]).tolist(), rel=1e-12)
            assert (row["count"], row["min"], row["max"]) == (60_000, values.min(), values.max())


def test_correlations_of_odd_columns(spark):
    """Made-up rows with missing, constant and infinite values; each pair counts the rows that have both."""
    inf, nan = math.inf, math.nan
    rows = [(1.0, 2.0, 0.1, nan, 1), (2.0, 4.1, 0.1, 5.0, None), (3.0, None, 0.1, inf, 3), (4.0, 8.2, 0.1, 1.0, 7), (None, 1.0, 0.2, 2.0, 2)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e int").repartition(3)
    found = {(r["col_a"], r["col_b"]): (r["corr"], r["n_pairs"]) for r in profiling.correlation_matrix(df).collect()}
    assert len(found) == 25 and found["a", "a"] == (1.0, 4) and found["a", "c"] == (None, 4)
    assert found["a", "b"] == found["b", "a"] == (pytest.approx(np.corrcoef([1, 2, 4], [2, 4.1, 8.2])[0, 1]), 3)
    assert found["b", "e"] == (pytest.approx(np.corrcoef([2, 8.2, 1], [1, 7, 2])[0, 1]), 3)
    assert math.isnan(found["a", "d"][0]) and found["a", "d"][1] == 3 and found["b", "d"][0] == pytest.approx(
        np.corrcoef([4.1, 8.2, 1], [5, 1, 2])[0, 1])
    empty = profiling.correlation_matrix(df.limit(0)).collect()
    assert len(empty) == 25 and all(r["corr"] is None and r["n_pairs"] == 0 for r in empty)


def test_profile_report(spark):
    rows = [(1, 1.0, "x", 9.0), (2, 2.0, "x", 9.0), (3, 3.0, None, 9.0), (4, 4.0, "y", 9.0), (10, None, "x", 9.0)]
    report = profiling.profile_report(spark.createDataFrame(rows, "n int, v double, t string, c double")).collect()
    assert [(r["position"], r["column_name"], r["data_type"], r["n_rows"], r["non_null"], r["n_distinct"], r["most_common"]) for r in report] == [
        (1, "n", "int", 5, 5, 5, "1"), (2, "v", "double", 5, 4, 4, "1.0"), (3, "t", "string", 5, 4, 2, "x"), (4, "c", "double", 5, 5, 1, "9.0")]
    n, v, t, c = report
    assert (n["mean"], n["min"], n["q25"], n["q50"], n["q75"], n["max"]) == (4.0, 1.0, 2.0, 3.0, 4.0, 10.0)
    assert n["std"] == pytest.approx(math.sqrt(12.5)) and n["skewness"] == 1.7
    assert (n["most_correlated_with"], n["correlation"]) == ("v", pytest.approx(1.0)) and v["most_correlated_with"] == "n"
    assert t["mean"] is None and t["most_correlated_with"] is None and c["most_correlated_with"] is None and c["skewness"] == 0.0


def test_two_hundred_columns(spark):
    """Every column of a wide table gets its profile; neighbours of the same pair are copies with a sign."""
    df = spark.range(300).selectExpr(*[f"{'-' if i % 2 else ''}hash(id, {i // 2}) / 1e6 AS c{i}" for i in range(200)])
    report = profiling.profile_report(df).collect()
    assert [(r["most_correlated_with"], round(r["correlation"], 9)) for r in report] == [(f"c{i ^ 1}", -1.0) for i in range(200)]
