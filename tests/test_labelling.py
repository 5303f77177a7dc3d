"""RFM, segments, labels and what is fitted on them, against NumPy and small cases worked out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from payrisk.operators import features as fx, metrics, quantiles
from payrisk.operators.clustering import kmeans_restarts, weighted_seeds
from payrisk.operators.joins import join_spread
from payrisk.operators.quantiles import order_statistics
from payrisk.plans import feature_jobs, label_jobs, profile_jobs
from payrisk.sources.export_csv import accepted, parse_lines, rejected
from tests import helpers


def labelled_customers(clean: pd.DataFrame) -> pd.DataFrame:
    """RFM, standardized values and fixed-centre cluster of every customer, in NumPy."""
    snapshot = clean["TransactionStartTime"].max() + pd.Timedelta(days=1)
    clean = clean[clean["CustomerId"].notna()]
    groups = clean.groupby("CustomerId")
    table = pd.DataFrame({"Recency": (snapshot - groups["TransactionStartTime"].max()).dt.days, "Frequency": groups.size(), "Monetary": groups["Amount"].sum()})
    z = ((table - table.mean()) / table.std(ddof=0)).to_numpy()
    centres = np.array([[-1.0, 1, 1], [0, 0, 0], [1, -1, -1]])
    for _ in range(10):
        nearest = ((z[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        centres = np.array([z[nearest == i].mean(axis=0) if (nearest == i).any() else centres[i] for i in range(3)])
    table["Cluster"] = ((z[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    table[["Recency_z", "Frequency_z", "Monetary_z"]] = z
    means = table.groupby("Cluster")["Recency"].mean()
    table["is_high_risk"] = (table["Cluster"] == means.idxmax()).astype(int)
    return table.sort_index()


@pytest.fixture(scope="module")
def customers(odd_dir):
    return labelled_customers(helpers.clean_frame(odd_dir))


def by_customer(df) -> pd.DataFrame:
    return df.toPandas().set_index("CustomerId").sort_index()


def test_rfm_scale_segments_and_labels(spark, odd_dir, customers):
    rfm = by_customer(label_jobs.rfm(spark, odd_dir))
    assert np.allclose(rfm[["Recency", "Frequency", "Monetary"]], customers[["Recency", "Frequency", "Monetary"]]) and list(rfm.index) == list(customers.index)
    names = ["Recency_z", "Frequency_z", "Monetary_z"]
    assert np.allclose(by_customer(label_jobs.rfm_standardized(spark, odd_dir))[names], customers[names])
    labels = by_customer(label_jobs.proxy_label_fixed_centres(spark, odd_dir))
    assert (labels[["Cluster", "is_high_risk"]] == customers[["Cluster", "is_high_risk"]]).all(axis=None)
    profiles = {row.Cluster: (row.customers, row.mean_recency) for row in label_jobs.cluster_profiles(spark, odd_dir).collect()}
    wanted = customers.groupby("Cluster")["Recency"].agg(["size", "mean"])
    assert {k: v[0] for k, v in profiles.items()} == wanted["size"].to_dict() and all(profiles[k][1] == pytest.approx(v) for k, v in wanted["mean"].items())
    assert label_jobs.high_risk_cluster(spark, odd_dir).first()["Cluster"] == wanted["mean"].idxmax()


def test_labels_reach_transactions(spark, odd_dir, customers):
    clean = helpers.clean_frame(odd_dir)
    expected = clean["CustomerId"].map(customers["is_high_risk"])
    rows = label_jobs.attach_label(spark, odd_dir).toPandas().set_index("TransactionId")["is_high_risk"]
    assert rows.reindex(clean["TransactionId"]).fillna(-1).tolist() == expected.fillna(-1).tolist()
    shares = {row.is_high_risk: row["count"] for row in label_jobs.label_distribution(spark, odd_dir).collect()}
    assert shares == expected.value_counts().to_dict()
    segments = label_jobs.fraud_rate_by_segment(spark, odd_dir).agg(F.sum("transactions"), F.sum("fraud_cases")).first()
    assert tuple(segments) == (len(clean), clean["FraudResult"].sum())


def test_date_parts_and_customer_statistics(spark):
    times = spark.createDataFrame([(dt.datetime(2024, 1, 15, 10, 30),)], "TransactionStartTime timestamp_ntz")
    assert tuple(times.select(*fx.date_parts().values()).first()) == (10, 15, 1, 2024)
    rows = spark.createDataFrame([(1, 100.0), (1, 200.0), (1, 300.0), (2, None)], "CustomerId long, Amount double")
    assert sorted(map(tuple, fx.customer_stats(rows).collect())) == [(1, 600.0, 200.0, 3, 100.0), (2, 0.0, 0.0, 0, 0.0)]
    joined = fx.attach_customer_stats(spark.createDataFrame([(1,), (3,), (None,)], "CustomerId long"), fx.customer_stats(rows)).collect()
    assert sorted((row.CustomerId or 0, row.TransactionCount, row.StdTransactionAmount) for row in joined) == [(0, 0, 0.0), (1, 3, 100.0), (3, 0, 0.0)]


def test_hot_and_null_customers_are_spread_over_tasks(spark):
    session = spark.newSession()
    for key, value in {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "20"}.items():
        session.conf.set(key, value)
    customer = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, F.concat(F.lit("c"), F.col("id") % 500))
    rows = session.range(30_000).select("id", customer.alias("customer"))
    lookup = rows.where("customer is not null and customer <> 'c1'").groupBy("customer").agg(F.count("*").alias("n")).checkpoint()
    joined = join_spread(rows, lookup, "customer", "n", "id")
    assert joined.exceptAll(rows.join(lookup, "customer", "left")).isEmpty() and joined.count() == 30_000
    largest = lambda df: df.groupBy(F.spark_partition_id()).agg(F.count("*").alias("count"), F.max("n")).agg(F.max("count")).first()[0]
    assert largest(joined) < 6_000 < 10_000 <= largest(rows.join(lookup, "customer", "left"))
    assert join_spread(rows, lookup.limit(0), "customer", "n", "id").count() == 30_000


def test_weight_of_evidence_of_null_and_unseen_categories(spark):
    rows = [("a", 0)] * 3 + [("a", 1), ("b", 1), ("b", 1), (None, 0)]
    woe = fx.fit_woe(spark.createDataFrame(rows, "c string, is_high_risk int"), ["c"])
    encoded = fx.attach_woe(spark.createDataFrame([("a",), ("b",), (None,), ("z",)], "c string"), woe, ["c"]).collect()
    assert {row.c: round(row.c_WOE, 6) for row in encoded} == {"a": 0.646627, "b": -1.810109, None: 0.897942, "z": 0.0}


def test_modes_and_currency_flags(spark, odd_dir):
    assert fx.mode_of(spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), (None,), (None,)], "c string"), "c") == "a"
    clean = helpers.clean_frame(odd_dir)
    fit = clean[clean["TransactionStartTime"] < pd.Timestamp("2023-04-01")]["CurrencyCode"]
    mode = sorted(fit.dropna().mode())[0]
    code = clean.set_index("TransactionId")["CurrencyCode"].fillna(mode)
    flags = feature_jobs.one_hot_currency(spark, odd_dir).where("flag = 1").toPandas().set_index("TransactionId")["category"]
    assert flags.to_dict() == code[code.isin(set(fit.dropna()) | {mode})].to_dict()


def test_order_statistics_of_near_and_tied_values(spark):
    draw = np.random.default_rng(3)
    values = np.concatenate([draw.normal(size=4000) * 1e9, np.full(500, 7.0), [1.0, np.nextafter(1.0, 2), 5e-324, 0.0]])
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    ranks = [0, 1, 1999, 2000, 2001, 2002, 2003, 2250, len(values) - 1]
    assert [order_statistics(df, {"x": ranks}, buckets=8)[("x", k)] for k in ranks] == np.sort(values)[ranks].tolist()


def test_sketch_saves_scans_and_is_never_trusted(spark, monkeypatch):
    values = np.floor(np.random.default_rng(6).lognormal(7, 4, 20000))
    df = spark.createDataFrame(pd.DataFrame({"x": values})).repartition(4)
    ranks, scans, scan = [4999, 5000, 9999, 10000, 14999], [], quantiles._histogram
    monkeypatch.setattr(quantiles, "_histogram", lambda *args: scans.append(1) or scan(*args))
    n, low, high, sketch = quantiles.column_counts(df, ["x"])["x"]
    wrong = [[high] * len(sketch), [low] * len(sketch), sketch[250:] + [high] * 250]
    used = []
    for approximate in [sketch, None, *wrong]:
        found = order_statistics(df, {"x": ranks}, {"x": (n, low, high, approximate)})
        assert [found["x", k] for k in ranks] == np.sort(values)[ranks].tolist()
        used.append(len(scans))
        scans.clear()
    assert used[0] < used[1]


def test_only_values_near_a_rank_are_put_in_buckets(spark, monkeypatch):
    df = spark.range(20000).select(F.when(F.col("id") % 4 == 0, F.col("id")).otherwise(7).alias("common"), F.col("id").alias("rare"))
    searched, scan = [], quantiles._histogram
    monkeypatch.setattr(quantiles, "_histogram", lambda df, intervals, buckets: searched.extend(intervals) or scan(df, intervals, buckets))
    assert order_statistics(df, {"common": [9999], "rare": [9999]}) == {("common", 9999): 7.0, ("rare", 9999): 9999.0}
    assert {interval.column for interval in searched} == {"rare"} and all(interval.hi - interval.lo < 400 for interval in searched)


def test_roc_auc_and_precision_recall_of_continuous_scores(spark):
    draw = np.random.default_rng(4)
    rows = [(m, int(y), float(round(s, 3) if i % 3 else s)) for m in "ab" for i, (y, s) in enumerate(zip(draw.random(600) < 0.2, draw.random(600), strict=True))]
    rows += [("c", 0, 0.5), ("d", 0, 0.1), ("d", 0, 0.4), ("d", 1, 0.4), ("d", 1, 0.5), ("d", 0, 0.6), ("d", 1, 0.9)]
    df = spark.createDataFrame(rows, "model_name string, label int, probability double").repartition(5)
    auc = {row.model_name: row.auc for row in metrics.roc_auc(df).collect()}
    curve = metrics.precision_recall_curve(df).toPandas()
    assert auc["c"] is None and round(auc["d"], 6) == 0.722222
    for model in "abd":
        own = np.array([(y, s) for m, y, s in rows if m == model])
        high, low = own[own[:, 0] == 1, 1], own[own[:, 0] == 0, 1]
        assert auc[model] == pytest.approx(((high[:, None] > low) + (high[:, None] == low) / 2).mean())
        average, before = 0.0, 0.0
        for row in curve[curve["model_name"] == model].sort_values("threshold", ascending=False).itertuples():
            chosen = own[own[:, 1] >= row.threshold, 0]
            assert (row.predicted_positive, row.true_positive) == (len(chosen), chosen.sum()) and row.recall == pytest.approx(chosen.sum() / len(high))
            average, before = average + (row.recall - before) * row.precision, row.recall
        assert row.average_precision == pytest.approx(average) and row.recall == 1


def test_restarted_clusters_are_numbered_by_their_first_coordinate(spark):
    points = spark.createDataFrame([(float(10 * (i % 3) + i % 2), float(i % 5)) for i in range(60)], "x double, y double")
    found, _ = kmeans_restarts(points, ["x", "y"], seeds=[1, 2, 3])
    assert {(int(row.x // 10), row.Cluster) for row in found.collect()} == {(0, 0), (1, 1), (2, 2)}


def test_restarts_cost_no_more_than_other_kmeans(spark, mid_dir):
    points = label_jobs.rfm_standardized(spark, mid_dir).checkpoint()
    names = ["Recency_z", "Frequency_z", "Monetary_z"]
    found, cost = kmeans_restarts(points, names)
    table = found.toPandas()
    own = table.groupby("Cluster")[names].transform("mean")
    assert cost == pytest.approx(((table[names] - own) ** 2).to_numpy().sum(), rel=1e-3)
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(points)
    assert cost <= 1.001 * min(KMeans(k=3, seed=seed).fit(vectors).summary.trainingCost for seed in range(4))
    again, same = kmeans_restarts(points.repartition(3), names)
    assert same == pytest.approx(cost) and again.exceptAll(found).isEmpty()


def test_starting_centres_are_drawn_by_squared_distance(spark):
    points = spark.createDataFrame([(0, 0.0), (1, 1.0), (2, 3.0)], "id long, x double")
    drawn = [[c[0] for c in start] for start in weighted_seeds(points, ["x"], 2, list(range(120)))]
    first = [start[0] for start in drawn]
    assert all(20 < first.count(x) < 60 for x in (0.0, 1.0, 3.0))
    after_zero = [b for a, b in drawn if a == 0.0]
    assert after_zero.count(3.0) > 0.75 * len(after_zero)  # 9 of 10 expected


def test_restarts_with_few_or_missing_points(spark):
    points = spark.createDataFrame([(1.0, 2.0), (1.0, 2.0), (None, 1.0), (5.0, float("nan"))], "x double, y double")
    found, cost = kmeans_restarts(points, ["x", "y"], seeds=[1, 2])
    assert sorted((row.x or 0, row.Cluster) for row in found.collect()) == [(0, None), (1.0, 0), (1.0, 0), (5.0, None)] and cost == 0
    assert kmeans_restarts(points.limit(0), ["x", "y"])[0].count() == 0


def test_numbers_in_exports_are_plain_decimals(spark):
    # Made-up export lines; only the amount differs.
    line = "t{},b,a,s,c,UGX,256,p,q,cat,ch,{},5,2023-02-01T00:00:00Z,2,0"
    amounts = ["nan", "Infinity", "1d", "-12.5", "1e3", ".5"]
    lines = spark.createDataFrame([("f", i + 2, line.format(i, amount)) for i, amount in enumerate(amounts)], "file_name string, line_number long, line string")
    parsed = parse_lines(lines)
    assert sorted(row.Amount for row in accepted(parsed).collect()) == [-12.5, 0.5, 1000.0] and rejected(parsed).count() == 3


def test_approximate_distinct_counts_stay_within_five_percent(spark, odd_dir, small_dir, mid_dir):
    for folder in (odd_dir, small_dir, mid_dir):
        raw = profile_jobs.raw(spark, folder)
        for row in profile_jobs.approx_distinct_counts(spark, folder).collect():
            exact = raw.select(row.column_name).where(F.col(row.column_name).isNotNull()).distinct().count()
            assert abs(row.approx_distinct - exact) <= 0.05 * exact, (folder, row)


def test_column_types_come_from_the_stored_table(spark, tmp_path):
    spark.range(3).selectExpr("id", "string(id) as name").write.parquet(str(tmp_path / "transactions.parquet"))
    assert [tuple(row)[:2] for row in profile_jobs.columns_by_type(spark, str(tmp_path)).orderBy("position").collect()] == [("id", "numeric"), ("name", "categorical")]


def test_feature_jobs_leave_the_session_alone(spark, odd_dir):
    split = feature_jobs.train_only_feature_fit(spark, odd_dir)
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
    assert split.where("split = 'test'").select("num__TransactionCount").distinct().count() > 1


def test_label_changes_between_snapshots(spark, odd_dir):
    clean, before, expected = helpers.clean_frame(odd_dir), {}, []
    for day in label_jobs.LABEL_SNAPSHOTS:
        now = labelled_customers(clean[clean["TransactionStartTime"] < day])["is_high_risk"].to_dict()
        switched = [(before[c], label) for c, label in now.items() if c in before]
        expected.append((day, len(now), len(now.keys() - before.keys()), sum(now.values()), switched.count((0, 1)), switched.count((1, 0))))
        before = now
    rows = label_jobs.label_stability(spark, odd_dir).orderBy("snapshot").collect()
    assert [(str(row.snapshot), *row[1:]) for row in rows] == expected


def test_label_changes_before_the_first_transaction(spark, odd_dir):
    rows = label_jobs.label_changes(label_jobs.clean(spark, odd_dir), ("1999-01-01",)).collect()
    assert [tuple(row)[1:] for row in rows] == [(0, 0, 0, 0, 0)]


def test_inactive_customers_by_label(spark, odd_dir):
    clean, expected = helpers.clean_frame(odd_dir), {}
    for day in label_jobs.LABEL_SNAPSHOTS[:3]:
        begin = pd.Timestamp(day)
        time = clean["TransactionStartTime"]
        active = set(clean.loc[(time >= begin) & (time < begin + pd.Timedelta(days=30)), "CustomerId"].dropna())
        for label, group in labelled_customers(clean[time < begin]).groupby("is_high_risk"):
            expected[day, label] = (len(group), len(set(group.index) - active))
    rows = label_jobs.label_outcomes(spark, odd_dir).collect()
    assert {(str(row.snapshot), row.is_high_risk): (row.customers, row.inactive_customers) for row in rows} == expected
    assert all(row.inactive_share == row.inactive_customers / row.customers for row in rows)
