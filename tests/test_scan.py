import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from eventlens.operators.scan import Agg, running


def _frame(spark, n=3000, seed=7):
    rng = np.random.default_rng(seed)
    # A hot key with 40% of the rows, so it spans several ranges.
    keys = np.where(rng.random(n) < 0.4, "hot", rng.choice(["a", "b", "c"], n))
    pdf = pd.DataFrame({"k": keys, "o": rng.permutation(n).astype("int64"),
                        "v": rng.integers(-9, 9, n).astype("int64"),
                        "f": np.where(rng.random(n) < 0.01, 999.0, rng.normal(size=n))})
    df = spark.createDataFrame(pdf).withColumn(
        "f", F.when(F.col("f") == 999.0, F.lit(float("nan"))).otherwise(F.col("f")))
    pdf["f"] = pdf["f"].replace(999.0, np.nan)
    return df, pdf


def _nan_running_max(s):
    out, m, seen = [], -math.inf, False
    for x in s:
        seen = seen or math.isnan(x)
        m = m if math.isnan(x) else max(m, x)
        out.append(math.nan if seen else m)
    return pd.Series(out, index=s.index)


def test_keyed_running_aggregates_equal_brute_force(spark):
    df, pdf = _frame(spark)
    aggs = [Agg("c", "count"), Agg("s", "sum", "v"), Agg("mx", "max", "f"), Agg("mn", "min", "v"),
            Agg("fi", "first", "v"), Agg("pv", "prev", "v")]
    got = running(df, ["k"], ["o"], aggs, num_ranges=5).toPandas().sort_values(["k", "o"]).reset_index(drop=True)
    exp = pdf.sort_values(["k", "o"]).reset_index(drop=True)
    g = exp.groupby("k")
    exp["c"] = g.cumcount() + 1
    exp["s"] = g["v"].cumsum()
    exp["mx"] = g["f"].transform(_nan_running_max)
    exp["mn"] = g["v"].cummin()
    exp["fi"] = g["v"].transform("first")
    exp["pv"] = g["v"].shift(1)
    for c in ["c", "s", "mx", "mn", "fi", "pv", "f"]:
        a = np.nan_to_num(got[c].astype(float).to_numpy(), nan=1e300)
        b = np.nan_to_num(exp[c].astype(float).to_numpy(), nan=1e300)
        assert np.array_equal(a, b), c


def test_unkeyed_running_total_does_not_depend_on_range_count(spark):
    df, pdf = _frame(spark, n=1000)
    expected = pdf.sort_values("o")["v"].cumsum().to_numpy()
    for n in (1, 3, 8):
        got = running(df, [], ["o"], [Agg("s", "sum", "v")], num_ranges=n).toPandas().sort_values("o")
        assert np.array_equal(got["s"].to_numpy(), expected)


def test_timestamps_survive_the_scan(spark):
    df = spark.createDataFrame([("a", "2024-03-04 00:00:01.5", 1), ("a", "2024-03-04 00:00:02", 2)],
                               "k string, t string, o int").withColumn("t", F.to_timestamp("t"))
    out = running(df, ["k"], ["o"], [Agg("n", "count")], num_ranges=2).orderBy("o").collect()
    assert [r["n"] for r in out] == [1, 2]
    assert str(out[0]["t"]).endswith("00:00:01.500000")
