from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from payrisk.operators.profiling import value_counts
from payrisk.plans import profile_jobs as pj
from tests.oracle import assert_same

NUMERIC = ["CountryCode", "Amount", "Value", "PricingStrategy", "FraudResult"]


def frame(data_dir: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/transactions.parquet").to_pandas()


def values(pdf: pd.DataFrame, c: str) -> np.ndarray:
    v = pdf[c].astype("float64").to_numpy()
    return np.sort(v[~np.isnan(v)])


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_sql_checked(spark, mid_dir, odd_dir, which):
    d = mid_dir if which == "mid" else odd_dir
    assert_same(pj.fraud_class_distribution(spark, d), pj.FRAUD_CLASS_SQL, d)
    assert_same(pj.top_categories(spark, d), pj.TOP_CATEGORIES_SQL, d)
    assert_same(pj.iqr_outlier_rows(spark, d), pj.IQR_OUTLIER_ROWS_SQL, d)
    assert_same(pj.describe_numeric(spark, d), pj.DESCRIBE_NUMERIC_SQL, d)
    assert_same(pj.missing_values(spark, d), pj.MISSING_VALUES_SQL, d)


def test_skewness_and_correlation(spark, odd_dir):
    pdf = frame(odd_dir)
    got = {r.column_name: r.skewness for r in pj.skewness_ranking(spark, odd_dir).collect()}
    for c in NUMERIC:
        v = values(pdf, c)
        if len(v) >= 3 and v.min() < v.max():
            want = pd.Series(v).skew()
            assert math.isclose(got[c], want, rel_tol=1e-9), (c, got[c], want)
    r = {(x.col_a, x.col_b): x.r for x in pj.correlation_matrix(spark, odd_dir).collect()}
    num = pdf[NUMERIC].astype("float64")
    want = num.corr()
    for a in NUMERIC:
        for b in NUMERIC:
            w = want.loc[a, b]
            if pd.isna(w) or num[a].nunique() < 2 or num[b].nunique() < 2:
                assert r[(a, b)] is None or a == b and num[a].nunique() >= 2
            else:
                assert math.isclose(r[(a, b)], w, rel_tol=1e-9, abs_tol=1e-12), (a, b)


def test_histogram_matches_numpy_auto(spark, odd_dir):
    pdf = frame(odd_dir)
    rows = pj.histogram_bins(spark, odd_dir).collect()
    for c in NUMERIC:
        v = values(pdf, c)
        mine = sorted((r for r in rows if r.column_name == c), key=lambda r: r.bin)
        if v.min() == v.max():
            assert [(m.lower, m.upper, m["count"]) for m in mine] == [(v[0] - 0.5, v[0] + 0.5, len(v))]
            continue
        counts, edges = np.histogram(v, bins="auto")
        assert [m["count"] for m in mine] == counts.tolist(), c
        assert np.allclose([m.lower for m in mine], edges[:-1])


def test_boxplot_and_summary(spark, odd_dir):
    pdf = frame(odd_dir)
    box = {r.column_name: r for r in pj.boxplot_stats(spark, odd_dir).collect()}
    summary = {r.column_name: r for r in pj.iqr_outlier_summary(spark, odd_dir).collect()}
    for c in NUMERIC:
        v = values(pdf, c)
        q25, q50, q75 = np.percentile(v, [25, 50, 75])
        b = box[c]
        assert (b.q25, b.q50, b.q75) == pytest.approx((q25, q50, q75))
        lo, hi = q25 - 1.5 * (q75 - q25), q75 + 1.5 * (q75 - q25)
        assert summary[c].outlier_count == int(((v < lo) | (v > hi)).sum())
        lw = min(q25, v[v >= lo].min())
        uw = max(q75, v[v <= hi].max())
        assert (b.lower_whisker, b.upper_whisker) == pytest.approx((lw, uw))
        assert b.n_beyond == int(((v < lw) | (v > uw)).sum())


def test_approximate_answers_within_bounds(spark, odd_dir):
    pdf = frame(odd_dir)
    for r in pj.approx_quartiles(spark, odd_dir).collect():
        v = values(pdf, r.column_name)
        n = len(v)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert q in set(v.tolist())
            assert (v < q).sum() <= (p + 0.01) * n and (v <= q).sum() >= (p - 0.01) * n
    for r in pj.approx_distinct_counts(spark, odd_dir).collect():
        exact = pdf[r.column_name].dropna().nunique()
        assert abs(r.approx_distinct - exact) <= 0.05 * exact


def test_profile_and_overview(spark, odd_dir):
    pdf = frame(odd_dir)
    prof = {(r.column_name, r.statistic): r.value for r in pj.profile_transactions(spark, odd_dir).collect()}
    assert prof[("*", "rows")] == len(pdf)
    assert prof[("*", "columns")] == len(pdf.columns)
    for c in NUMERIC:
        v = values(pdf, c)
        assert prof[(c, "count")] == len(v)
        assert prof[(c, "missing_count")] == len(pdf) - len(v)
    for c in ["CurrencyCode", "ProductCategory", "CustomerId"]:
        assert prof[(c, "distinct")] == pdf[c].dropna().nunique()
    overview = pj.table_overview(spark, odd_dir).collect()
    assert [r.column_name for r in overview] == list(pdf.columns)
    assert all(r.row_count == len(pdf) for r in overview)
    consts = {r.column_name: r.value for r in pj.constant_columns(spark, odd_dir).collect()}
    for c in pdf.columns:
        nun = pdf[c].dropna().nunique() if c != "Amount" else len(set(values(pdf, c)))
        assert (c in consts) == (nun == 1), c


def test_density_curve_matches_direct_sum(spark, odd_dir):
    pdf = frame(odd_dir)
    v = values(pdf, "Value")
    n = len(v)
    h = v.std(ddof=1) * n ** (-0.2)
    bins = [r for r in pj.histogram_bins(spark, odd_dir).collect() if r.column_name == "Value"]
    w = bins[0].upper - bins[0].lower
    got = sorted((r for r in pj.density_curve(spark, odd_dir).collect() if r.column_name == "Value"), key=lambda r: r.point)
    assert len(got) == 200
    for r in got[::37]:
        z = (r.x - v) / h
        want = n * w / (n * h) * (np.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)).sum()
        assert math.isclose(r.density, want, rel_tol=1e-9, abs_tol=1e-12)


def test_values_of_each_text_column_are_counted_apart(spark, tmp_path, capsys):
    rows = spark.createDataFrame([("x", "1"), ("x", None), ("y", "x")], "a string, b string")
    rows.write.parquet(str(tmp_path / "rows"))
    counts = value_counts(spark.read.parquet(str(tmp_path / "rows")), ["a", "b"])
    assert sorted(map(tuple, counts.collect())) == [("a", "x", 2), ("a", "y", 1), ("b", "1", 1), ("b", "x", 1)]
    counts.explain()
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<a:string>" in plan and "ReadSchema: struct<b:string>" in plan
