"""Profiling jobs over the raw transaction feed, copies included.

Each job reads only the columns it needs, and NaN amounts count as missing.
Statistics are computed by Spark aggregations; the small per-column results
are assembled into DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import profiling as prof
from payrisk.operators.quantiles import exact_quantiles, numeric_value
from payrisk.plans.common import raw_transactions, sized_session
from payrisk.session import run_dir, table_path
from payrisk.sources.transactions import COLUMNS, NUMERIC_COLUMNS, STRING_COLUMNS

DESCRIBE_SCHEMA = (
    "column_name string, count bigint, mean double, std double, min double, "
    "q25 double, q50 double, q75 double, max double"
)

FRAUD_CLASS_SQL = """
SELECT FraudResult, COUNT(*)::BIGINT AS count,
       ROUND(100.0 * COUNT(*) / SUM(COUNT(*)) OVER (), 2) AS pct,
       ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, FraudResult)::INT AS rank
FROM transactions WHERE FraudResult IS NOT NULL GROUP BY FraudResult
"""

TOP_CATEGORIES_SQL = """
WITH cells AS (
  SELECT column_name, value FROM (
    UNPIVOT (SELECT TransactionId, BatchId, AccountId, SubscriptionId, CustomerId, CurrencyCode,
                    ProviderId, ProductId, ProductCategory, ChannelId, TransactionStartTime FROM transactions)
    ON COLUMNS(*) INTO NAME column_name VALUE value)),
counts AS (SELECT column_name, value, COUNT(*) AS count FROM cells GROUP BY column_name, value),
ranked AS (SELECT column_name, value, count,
                  ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY count DESC, value COLLATE "C") AS rank
           FROM counts)
SELECT column_name, rank::INT AS rank, value, count::BIGINT AS count FROM ranked WHERE rank <= 10
"""

IQR_OUTLIER_ROWS_SQL = """
WITH a AS (SELECT CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS v FROM transactions),
q AS (SELECT quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.75) AS q75 FROM a),
f AS (SELECT q25 - 1.5 * (q75 - q25) AS lower_fence, q75 + 1.5 * (q75 - q25) AS upper_fence FROM q)
SELECT t.TransactionId, t.Amount, f.lower_fence, f.upper_fence
FROM transactions t, f
WHERE NOT isnan(t.Amount) AND (t.Amount < f.lower_fence OR t.Amount > f.upper_fence)
"""


PREVIEW_COLUMNS = [c for c in COLUMNS if c not in ("TransactionStartTime", "ReceivedAt")] + ["TransactionStartTime", "ReceivedAt"]


DESCRIBE_NUMERIC_SQL = """
WITH cells AS (
  SELECT column_name, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM (
    UNPIVOT (SELECT CountryCode::DOUBLE AS CountryCode, Amount, Value::DOUBLE AS Value,
                    PricingStrategy::DOUBLE AS PricingStrategy, FraudResult::DOUBLE AS FraudResult FROM transactions)
    ON COLUMNS(*) INTO NAME column_name VALUE v))
SELECT column_name, COUNT(v)::BIGINT AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, MAX(v) AS max
FROM cells GROUP BY column_name
"""

MISSING_VALUES_SQL = """
WITH counts AS (
  SELECT c.column_name, c.position, SUM(CASE WHEN c.is_null THEN 1 ELSE 0 END) AS missing_count, COUNT(*) AS total
  FROM (
    SELECT UNNEST([
      {'column_name': 'TransactionId', 'position': 1, 'is_null': TransactionId IS NULL},
      {'column_name': 'BatchId', 'position': 2, 'is_null': BatchId IS NULL},
      {'column_name': 'AccountId', 'position': 3, 'is_null': AccountId IS NULL},
      {'column_name': 'SubscriptionId', 'position': 4, 'is_null': SubscriptionId IS NULL},
      {'column_name': 'CustomerId', 'position': 5, 'is_null': CustomerId IS NULL},
      {'column_name': 'CurrencyCode', 'position': 6, 'is_null': CurrencyCode IS NULL},
      {'column_name': 'CountryCode', 'position': 7, 'is_null': CountryCode IS NULL},
      {'column_name': 'ProviderId', 'position': 8, 'is_null': ProviderId IS NULL},
      {'column_name': 'ProductId', 'position': 9, 'is_null': ProductId IS NULL},
      {'column_name': 'ProductCategory', 'position': 10, 'is_null': ProductCategory IS NULL},
      {'column_name': 'ChannelId', 'position': 11, 'is_null': ChannelId IS NULL},
      {'column_name': 'Amount', 'position': 12, 'is_null': Amount IS NULL OR isnan(Amount)},
      {'column_name': 'Value', 'position': 13, 'is_null': Value IS NULL},
      {'column_name': 'TransactionStartTime', 'position': 14, 'is_null': TransactionStartTime IS NULL},
      {'column_name': 'PricingStrategy', 'position': 15, 'is_null': PricingStrategy IS NULL},
      {'column_name': 'FraudResult', 'position': 16, 'is_null': FraudResult IS NULL},
      {'column_name': 'ReceivedAt', 'position': 17, 'is_null': ReceivedAt IS NULL}
    ], max_depth := 2) FROM transactions) c
  GROUP BY c.column_name, c.position)
SELECT column_name, missing_count::BIGINT AS missing_count,
       ROUND_EVEN(100.0 * missing_count / total, 2)::DOUBLE AS missing_pct,
       ROW_NUMBER() OVER (ORDER BY missing_count DESC, position)::INT AS rank
FROM counts WHERE missing_count > 0
"""

def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_transactions(spark, data_dir)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-null count of every column, with the table's shape."""
    return prof.table_overview(raw(spark, data_dir))


def columns_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric, categorical or other for every column, as the stored table types it."""
    return prof.schema_rows(spark.read.parquet(table_path(data_dir, "transactions"))).select("column_name", "kind", "position")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of every numeric column."""
    df = raw(spark, data_dir).select(*NUMERIC_COLUMNS)
    rows = prof.describe_numeric(df, NUMERIC_COLUMNS)
    cols = [c.split()[0] for c in DESCRIBE_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], DESCRIBE_SCHEMA)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, distinct, top and freq of every text column."""
    return prof.describe_categorical(raw(sized_session(spark, data_dir), data_dir), STRING_COLUMNS)


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count, share and rank of columns with nulls."""
    return prof.missing_values(raw(spark, data_dir))


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns holding a single distinct non-null value."""
    return prof.constant_columns(raw(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five delivered rows by TransactionId (a top-5 over partitions)."""
    return raw(spark, data_dir).orderBy("TransactionId").limit(5).select(*PREVIEW_COLUMNS)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent values of every text column."""
    return prof.top_values(raw(sized_session(spark, data_dir), data_dir), STRING_COLUMNS, 10)


def fraud_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, share and rank of each fraud class."""
    return prof.class_distribution(raw(spark, data_dir).select("FraudResult"), "FraudResult")


def approx_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles within 1% rank error, from mergeable per-partition sketches."""
    df = raw(spark, data_dir).select(*NUMERIC_COLUMNS)
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.percentile_approx(numeric_value(df, c), [0.25, 0.5, 0.75], accuracy).alias("q"),
                F.count(numeric_value(df, c)).alias("n"),
            )
            for c in NUMERIC_COLUMNS
        ]
    )
    return (
        df.agg(cells.alias("r"))
        .select(F.inline("r"))
        .where(F.col("n") > 0)
        .select("column_name", *[F.col("q")[i].alias(f"q{p}") for i, p in enumerate((25, 50, 75))])
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog distinct counts of the text columns (2% standard error)."""
    return prof.approx_distinct(raw(spark, data_dir).select(*STRING_COLUMNS), STRING_COLUMNS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of numeric columns."""
    r = prof.correlations(raw(spark, data_dir).select(*NUMERIC_COLUMNS), NUMERIC_COLUMNS)
    rows = [(a, b, r[(a, b)]) for a in NUMERIC_COLUMNS for b in NUMERIC_COLUMNS]
    return spark.createDataFrame(rows, "col_a string, col_b string, r double")


def top_correlated_pairs(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` distinct pairs with the largest absolute correlation."""
    r = prof.correlations(raw(spark, data_dir).select(*NUMERIC_COLUMNS), NUMERIC_COLUMNS)
    pairs = [
        (abs(r[(a, b)]), i, j, a, b)
        for i, a in enumerate(NUMERIC_COLUMNS)
        for j, b in enumerate(NUMERIC_COLUMNS)
        if i < j and r[(a, b)] is not None
    ]
    pairs.sort(key=lambda t: (-t[0], t[1], t[2]))
    rows = [(a, b, v, n + 1) for n, (v, _, _, a, b) in enumerate(pairs[:k])]
    return spark.createDataFrame(rows, "col_a string, col_b string, abs_r double, rank int")


def skewness_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns ranked by absolute bias-corrected skewness."""
    m = prof.moments(raw(spark, data_dir).select(*NUMERIC_COLUMNS), NUMERIC_COLUMNS)
    rows = []
    for i, c in enumerate(NUMERIC_COLUMNS):
        s = m[c]
        rows.append((c, prof.corrected_skew(s["count"], s["g"], s["min"], s["max"]), i))
    rows.sort(key=lambda t: (t[1] is None, -abs(t[1]) if t[1] is not None else 0.0, t[2]))
    return spark.createDataFrame([(c, g, n + 1) for n, (c, g, _) in enumerate(rows)], "column_name string, skewness double, rank int")


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and points beyond the whiskers of each numeric column."""
    rows = prof.boxplot_rows(raw(spark, data_dir).select(*NUMERIC_COLUMNS), NUMERIC_COLUMNS)
    schema = "column_name string, q25 double, q50 double, q75 double, lower_whisker double, upper_whisker double, n_beyond bigint"
    cols = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def iqr_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows whose Amount lies strictly outside the 1.5 IQR fences."""
    df = raw(spark, data_dir).select("TransactionId", "Amount")
    q = exact_quantiles(df, ["Amount"], [0.25, 0.75])["Amount"]
    if q[0.25] is None:
        return df.where(F.lit(False)).select("TransactionId", "Amount", F.lit(None).cast("double").alias("lower_fence"), F.lit(None).cast("double").alias("upper_fence"))
    lo, hi = prof.fences(q[0.25], q[0.75])
    v = numeric_value(df, "Amount")
    return df.where((v < F.lit(lo)) | (v > F.lit(hi))).select(
        "TransactionId", "Amount", F.lit(lo).alias("lower_fence"), F.lit(hi).alias("upper_fence")
    )


def iqr_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier count and share of every numeric column, largest first."""
    df = raw(spark, data_dir).select(*NUMERIC_COLUMNS)
    rows = outlier_rows(df)
    return spark.createDataFrame(rows, "column_name string, outlier_count bigint, outlier_pct double, rank int")


def outlier_rows(df: DataFrame) -> list[tuple]:
    stats = prof.column_counts(df, NUMERIC_COLUMNS)
    cols = [c for c in NUMERIC_COLUMNS if stats[c][0]]
    q = exact_quantiles(df, cols, [0.25, 0.75], stats)
    bounds = {c: prof.fences(q[c][0.25], q[c][0.75]) for c in cols}
    counts = prof.outlier_counts(df, bounds)
    total = df.count()
    ordered = sorted(((counts[c], i, c) for i, c in enumerate(cols)), key=lambda t: (-t[0], t[1]))
    return [(c, n, half_even(100.0 * n / total), r + 1) for r, (n, _, c) in enumerate(ordered)]


def half_even(x: float, places: int = 2) -> float:
    """Round half to even on the decimal value, as the SQL ``bround`` does."""
    from decimal import ROUND_HALF_EVEN, Decimal

    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_EVEN))


def histogram_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatic equal-width histogram of every numeric column."""
    out, _ = prof.histogram(raw(spark, data_dir).select(*NUMERIC_COLUMNS), NUMERIC_COLUMNS)
    return out


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density at 200 points, scaled to the histogram counts."""
    return prof.kde_curve(raw(spark, data_dir).select(*NUMERIC_COLUMNS), NUMERIC_COLUMNS, 200)


def profile_rows(df: DataFrame) -> list[tuple]:
    """Long (column_name, statistic, value) rows of the whole-table profile."""
    total = df.count()
    numeric = [c for c in NUMERIC_COLUMNS if c in df.columns]
    text = [c for c in STRING_COLUMNS if c in df.columns]
    other = [c for c in df.columns if c not in numeric and c not in text]
    described = {r["column_name"]: r for r in prof.describe_numeric(df, numeric)}
    with_values = [c for c in numeric if described[c]["count"]]
    bounds = {c: prof.fences(described[c]["q25"], described[c]["q75"]) for c in with_values}
    outliers = prof.outlier_counts(df, bounds)
    cats = {r["column_name"]: r for r in prof.describe_categorical(df, text).collect()}
    other_counts = {r["column_name"]: r["non_null_count"] for r in prof.long_counts(df, other).collect()} if other else {}

    def pct(n):
        return half_even(100.0 * n / total) if total else None

    rows: list[tuple] = []
    for c in numeric:
        d = described[c]
        missing = total - d["count"]
        rows += [(c, s, None if d[s] is None else float(d[s])) for s in ("count", "mean", "std", "min", "q25", "q50", "q75", "max")]
        rows.append((c, "skew", d["skew"]))
        rows += [(c, "missing_count", float(missing)), (c, "missing_pct", pct(missing))]
        n_out = outliers.get(c)
        rows += [(c, "outlier_count", None if n_out is None else float(n_out)), (c, "outlier_pct", None if n_out is None else pct(n_out))]
    for c in text:
        r = cats[c]
        missing = total - r["count"]
        rows += [(c, "count", float(r["count"])), (c, "distinct", float(r["distinct"]))]
        rows += [(c, "missing_count", float(missing)), (c, "missing_pct", pct(missing))]
    for c in other:
        rows += [(c, "count", float(other_counts[c])), (c, "missing_count", float(total - other_counts[c]))]
    rows += [("*", "rows", float(total)), ("*", "columns", float(len(df.columns)))]
    return rows


def profile_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the long profile table and return it as read back."""
    df = raw(sized_session(spark, data_dir), data_dir)
    rows = profile_rows(df)
    out_dir = out_dir or run_dir(spark, "profile_transactions")
    spark.createDataFrame(rows, "column_name string, statistic string, value double").coalesce(1).write.parquet(out_dir)
    return spark.read.parquet(out_dir)

