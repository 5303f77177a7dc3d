from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from payrisk.operators import running
from payrisk.plans import feature_jobs as fj
from payrisk.plans import label_jobs as lj
from payrisk.sources import transactions as tx
from tests import helpers


def test_ingest_matches_python_rules(spark, odd_dir):
    want = helpers.clean_frame(odd_dir).set_index("TransactionId")
    got = lj.ingest_transactions(spark, odd_dir).toPandas().set_index("TransactionId")
    assert sorted(got.index) == sorted(want.index)
    for tid in want.index[:2000]:
        assert got.at[tid, "TransactionStartTime"].to_pydatetime() == want.at[tid, "TransactionStartTime"]
        a, b = got.at[tid, "Amount"], want.at[tid, "Amount"]
        assert (pd.isna(a) and pd.isna(b)) or a == b


def test_customer_stats(spark, odd_dir):
    want = helpers.customer_stats(helpers.clean_frame(odd_dir))
    got = {r.CustomerId: r for r in fj.customer_stats(spark, odd_dir).collect()}
    assert set(got) == set(want)
    for cid, (total, avg, n, std) in want.items():
        r = got[cid]
        assert r.TransactionCount == n
        assert math.isclose(r.TotalTransactionAmount, total, rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(r.AverageTransactionAmount, avg, rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(r.StdTransactionAmount, std, rel_tol=1e-7, abs_tol=1e-6)


def test_woe_table_and_label_rows(spark, odd_dir):
    clean = helpers.clean_frame(odd_dir)
    labels = {r.CustomerId: r.is_high_risk for r in lj.proxy_label_fixed_centres(spark, odd_dir).collect()}
    clean["is_high_risk"] = clean["CustomerId"].map(labels)
    want = helpers.woe(clean, ["ProviderId", "ProductId", "ProductCategory", "ChannelId", "CountryCode"])
    got = {(r.feature, r.category): r.woe for r in fj.woe_table(spark, odd_dir).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-12), k
    projection = fj.feature_label_projection(spark, odd_dir)
    assert "FraudResult" not in projection.columns
    assert projection.count() == int(clean["is_high_risk"].notna().sum())


def test_fit_set_imputation_and_scaling(spark, odd_dir):
    clean = helpers.clean_frame(odd_dir)
    fit = clean[clean["TransactionStartTime"] < pd.Timestamp("2023-04-01")]
    med = {c: float(np.median(fit[c].dropna().astype(float))) for c in ("Amount", "Value")}
    got = fj.impute_median(spark, odd_dir).toPandas().set_index("TransactionId")
    src = clean.set_index("TransactionId")
    for c in ("Amount", "Value"):
        filled = src[c].astype(float).fillna(med[c])
        assert np.allclose(got.loc[filled.index, c].to_numpy(), filled.to_numpy())
    z = fj.standardize_features(spark, odd_dir).toPandas().set_index("TransactionId")
    for c in ("Amount", "Value", "PricingStrategy"):
        v = src[c].astype(float)
        v = v.fillna(float(np.median(v.dropna())))
        want = (v - v.mean()) / v.std(ddof=0)
        assert np.allclose(z.loc[v.index, f"{c}_z"].to_numpy(), want.to_numpy(), rtol=1e-9, atol=1e-12)
    hot = fj.one_hot_currency(spark, odd_dir)
    per = hot.groupBy("TransactionId").agg(F.sum("flag").alias("s"), F.count("*").alias("n")).collect()
    assert len(per) == len(clean)
    assert all(r.s <= 1 for r in per)


def test_feature_state_round_trip(spark, odd_dir):
    direct = fj.feature_matrix_fixed_centres(spark, odd_dir)
    reloaded = fj.feature_state_save_load(spark, odd_dir)
    cols = direct.columns
    assert reloaded.columns == cols
    a = direct.toPandas().sort_values("TransactionId").reset_index(drop=True)
    b = reloaded.toPandas()[cols].sort_values("TransactionId").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_exact=True, check_dtype=False)
    names = [r.feature_name for r in fj.assemble_features(spark, odd_dir).orderBy("position").collect()]
    assert names == cols[1:]
    assert names[-1] == "is_high_risk" and names[15] == "num__CountryCode_WOE"


REQUEST_BODIES = [
    # Made-up request bodies for the validation rules.
    (None, "not_json_object"),
    ("", "not_json_object"),
    ("null", "not_json_object"),
    ('{"num__x": 1', "not_json_object"),
    ("[1, 2]", "not_json_object"),
    ('{"num__x": 1, "cat__c": 1} and more', "not_json_object"),
    ('{"num__x": 1, "cat__c": 1}]', "not_json_object"),
    ('{"num__x": 1, "cat__c": 1}, {"num__x": 1}', "not_json_object"),
    ("{'num__x': 1, 'cat__c': 1}", "not_json_object"),
    ('{"num__x": 1}', "missing_field"),
    ('{"NUM__X": 1, "cat__c": 1}', "missing_field"),
    ('{"num__x": null, "cat__c": 1}', "null_field"),
    ('{"num__x": 1, "cat__c": 1, "num__x": null}', "null_field"),
    ('{"num__x": "1,5", "cat__c": 1}', "invalid_value"),
    ('{"num__x": NaN, "cat__c": 1}', "invalid_value"),
    ('{"num__x": -Infinity, "cat__c": 1}', "invalid_value"),
    ('{"num__x": "NaN", "cat__c": 1}', "invalid_value"),
    ('{"num__x": 1e999, "cat__c": 1}', "invalid_value"),
    ('{"num__x": "true", "cat__c": 1}', "invalid_value"),
    ('{"num__x": [1], "cat__c": 1}', "invalid_value"),
    ('{"num__x": "1d", "cat__c": 1}', "invalid_value"),
    ('{"num__x": true, "cat__c": 1.5}', "invalid_value"),
    ('{"num__x": 1, "cat__c": true}', "invalid_value"),
    ('{"num__x": true, "cat__c": "2"}', [1.0, 2.0]),
    ('{"num__x": null, "cat__c": 1, "num__x": 3}', [3.0, 1.0]),
    ('{"num__x": "-0.5", "cat__c": 1.0, "extra": [1], "more": {"a": 1, "a": NaN}}', [-0.5, 1.0]),
]


def test_more_tasks_tell_copies_apart_in_a_larger_feed(spark, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_TASK", 20)
    rows = spark.range(600).select(F.concat(F.lit("t"), F.col("id") % 500).alias("TransactionId"), F.lit("2023-01-09T10:00:00Z").alias("TransactionStartTime"))
    clean = tx.clean_transactions(rows).select("TransactionId", F.spark_partition_id().alias("task")).toPandas()
    assert sorted(clean["TransactionId"]) == sorted(f"t{i}" for i in range(500))
    assert clean["task"].nunique() > 20 and clean.groupby("task").size().max() < 60
