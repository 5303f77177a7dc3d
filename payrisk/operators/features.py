"""Transaction-level model inputs: date parts, customer amount statistics,
weight of evidence, imputation and one-hot currency.

Fitted lookups (a row per customer or category) are stored tables joined by key,
however many rows they have. Spark knows a stored table's size: it sends a small
one to every task, so that the transactions stay where they are, and shuffles
both sides for a large one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.operators.joins import join_spread
from payrisk.operators.running import stored

DATE_PARTS = ["TransactionHour", "TransactionDay", "TransactionMonth", "TransactionYear"]
STAT_COLUMNS = ["TotalTransactionAmount", "AverageTransactionAmount", "TransactionCount", "StdTransactionAmount"]
WOE_COLUMNS = ["ProviderId", "ProductId", "ProductCategory", "ChannelId", "CountryCode"]


def date_parts(time_col: str = "TransactionStartTime") -> dict[str, Column]:
    """Hour, day of month, month and year of a UTC ``timestamp_ntz``."""
    t = F.col(time_col)
    return {
        "TransactionHour": F.hour(t).cast("int"),
        "TransactionDay": F.dayofmonth(t).cast("int"),
        "TransactionMonth": F.month(t).cast("int"),
        "TransactionYear": F.year(t).cast("int"),
    }


def customer_stats(df: DataFrame, customer_col: str = "CustomerId", amount_col: str = "Amount") -> DataFrame:
    """Sum, mean, count and sample deviation of non-null amounts per customer.

    Partial aggregation sums a hot customer's rows inside each task before the
    shuffle, so the shuffle carries one row per customer and task.
    """
    a = F.col(amount_col)
    g = df.where(F.col(customer_col).isNotNull()).groupBy(customer_col).agg(
        F.sum(a).alias("_sum"), F.count(a).alias("_n"), F.avg(a).alias("_avg"), F.stddev_samp(a).alias("_std")
    )
    return g.select(
        F.col(customer_col),
        F.coalesce(F.col("_sum"), F.lit(0.0)).cast("double").alias("TotalTransactionAmount"),
        F.coalesce(F.col("_avg"), F.lit(0.0)).cast("double").alias("AverageTransactionAmount"),
        F.col("_n").cast("bigint").alias("TransactionCount"),
        F.when(F.col("_n") >= 2, F.col("_std")).otherwise(F.lit(0.0)).cast("double").alias("StdTransactionAmount"),
    )


def attach_customer_stats(df: DataFrame, stats: DataFrame, customer_col: str = "CustomerId", row_id: str | None = None) -> DataFrame:
    """Each row with its customer's four statistics; unknown or null customers get 0.

    With ``row_id``, a column that tells rows apart, the rows of a very active customer are spread over tasks.
    """
    joined = join_spread(df, stats, customer_col, "TransactionCount", row_id) if row_id else df.join(stats, customer_col, "left")
    return joined.withColumns(
        {
            c: F.coalesce(F.col(c), F.lit(0).cast("bigint" if c == "TransactionCount" else "double"))
            for c in STAT_COLUMNS
        }
    )


def category_text(c: str) -> Column:
    """The category of a value as exact text; null stays null (its own category)."""
    return F.col(c).cast("string")


def woe_counts(df: DataFrame, cols: list[str], label_col: str = "is_high_risk") -> DataFrame:
    """Rows and positives per (feature, category) over labelled rows.

    The five columns are stacked into (feature, category) cells and grouped
    once; counts combine map-side, so a category holding most rows costs one
    partial row per task.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), category_text(c).alias("category")) for c in cols])
    y = F.col(label_col).cast("bigint")
    return (
        df.where(F.col(label_col).isNotNull())
        .select(F.inline(cells), y.alias("_y"))
        .groupBy("feature", "category")
        .agg(F.count("*").alias("rows"), F.sum("_y").alias("positives"))
    )


def fit_woe(df: DataFrame, cols: list[str] = WOE_COLUMNS, label_col: str = "is_high_risk") -> DataFrame:
    """(feature, category, good, bad, woe): ln of a category's share of good rows over its share of bad ones.

    Half a row is added to both counts; a feature with one category has 0.
    """
    counts = woe_counts(df, cols, label_col).select(
        "feature", "category", (F.col("rows") - F.col("positives") + 0.5).alias("good"), (F.col("positives") + 0.5).alias("bad")
    )
    counts = stored(counts, "category_counts")
    # One row for each of ``cols``, so the shares are constants and the result stays as small as the stored counts.
    totals = counts.groupBy("feature").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"), F.count("*").alias("n")).collect()
    woe = F.lit(0.0)
    for row in totals:
        own = F.ln((F.col("good") / row.good) / (F.col("bad") / row.bad)) if row.n > 1 else F.lit(0.0)
        woe = F.when(F.col("feature") == row.feature, own).otherwise(woe)
    return counts.withColumn("woe", woe)


def attach_woe(df: DataFrame, woe: DataFrame, cols: list[str] = WOE_COLUMNS) -> DataFrame:
    """Add ``<col>_WOE``; null is a category of its own, and unseen categories get 0."""
    for c in cols:
        fitted = woe.where(F.col("feature") == c).select(F.col("category").alias("_category"), F.col("woe").alias(f"{c}_WOE"))
        df = df.join(fitted, category_text(c).eqNullSafe(F.col("_category")), "left").drop("_category")
    return df.fillna(0.0, [f"{c}_WOE" for c in cols])


def mode_of(df: DataFrame, c: str) -> str | None:
    """Most frequent non-null text value; the smallest in binary order on a tie."""
    row = (
        df.where(F.col(c).isNotNull())
        .groupBy(c)
        .agg(F.count("*").alias("n"))
        .orderBy(F.desc("n"), F.asc(c))
        .limit(1)
        .first()
    )
    return None if row is None else row[c]


def categories_of(df: DataFrame, c: str, fill: str | None) -> list[str]:
    """Distinct values after filling nulls with ``fill``, in binary order: the names of the one-hot columns."""
    v = F.coalesce(F.col(c), F.lit(fill)) if fill is not None else F.col(c)
    return sorted(r["v"] for r in df.select(v.alias("v")).where(F.col("v").isNotNull()).distinct().collect())


def one_hot(c: Column, categories: list[str], prefix: str) -> dict[str, Column]:
    """One 0/1 int column per category, named ``prefix + category``."""
    return {f"{prefix}{cat}": F.coalesce((c == F.lit(cat)).cast("int"), F.lit(0)) for cat in categories}
