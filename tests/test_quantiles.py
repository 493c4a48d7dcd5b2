"""Exact quantiles of groups with many equal values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vireo.operators.quantiles import exact_quantiles


def test_ties_are_counted_not_collected(spark, capsys):
    df = spark.range(90_000).select((F.col("id") % 2).alias("g"), F.when(F.col("id") % 3 == 0, 0.5).otherwise(
        F.xxhash64("id") % 1_000_000 / 1e6).alias("x"))
    df = df.union(spark.createDataFrame([(2, 1.0), (2, 4.0), (3, 7.0), (3, None)], "g long, x double"))
    probs = [0.0, 0.25, 0.5, 0.7, 0.95, 1.0]
    out = exact_quantiles(df, ["g"], "x", probs, list("abcdef"))
    values = df.where("x IS NOT NULL").toPandas().groupby("g").x
    got = {r.g: r for r in out.collect()}
    assert set(got) == {0, 1, 2, 3}
    for g, x in values:
        assert got[g].rows == len(x)
        assert [got[g][c] for c in "abcdef"] == pytest.approx(np.quantile(x, probs).tolist())
    out.explain()
    assert "collect_list" not in capsys.readouterr().out
