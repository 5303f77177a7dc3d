"""Feature jobs: date parts, customer statistics, weight of evidence, imputation,
scaling, one-hot currency and the labelled model input table.

"Fit set" jobs fit their state on clean transactions before the fit cutoff and
apply it to every clean transaction, the way a model trained on history is
applied to later rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.operators import features as fx, labeling
from payrisk.operators.feature_state import CURRENCY_PREFIX, FEATURE_INPUTS, LABEL, NUM_PREFIX, RAW_INPUTS, FeatureState, fit_feature_state
from payrisk.operators.drift import decile_edges, stability_index
from payrisk.operators.quantiles import exact_quantiles
from payrisk.operators.running import stored
from payrisk.operators.scaling import fit_standard_scale, standard_scale
from payrisk.operators.splitting import stratified_split
from payrisk.plans.common import FIT_CUTOFF, RFM_INPUTS, before_cutoff, clean, clean_once, sized_session
from payrisk.session import feature_session, run_dir, shared_dir
from payrisk.sources.versions import VersionedTables

PROJECTION_COLUMNS = [
    "TransactionId", "BatchId", "AccountId", "SubscriptionId", "CustomerId", "CurrencyCode", "CountryCode",
    "ProviderId", "ProductId", "ProductCategory", "ChannelId", "Amount", "Value", "TransactionStartTime",
    "PricingStrategy",
]


WOE_INPUTS = RFM_INPUTS + fx.WOE_COLUMNS


def labelled(clean_df: DataFrame) -> DataFrame:
    """Clean transactions with the fixed-centre proxy label of their customer."""
    labels = stored(labeling.proxy_labels_fixed_centres(clean_df).select("CustomerId", "is_high_risk", "Frequency"), "labels")
    return labeling.attach_label(clean_df, labels)


def labelled_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions with their label and the columns of the feature state, stored: for jobs that read them several times."""
    return stored(labelled(clean_once(sized_session(spark, data_dir), data_dir, FEATURE_INPUTS)), "labelled")


def datetime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC hour, day, month and year of every clean transaction."""
    return clean(spark, data_dir, ["TransactionStartTime"]).select("TransactionId", *[v.alias(k) for k, v in fx.date_parts().items()])


def customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount statistics of every customer over all clean transactions."""
    return fx.customer_stats(clean(spark, data_dir, RFM_INPUTS))


def attach_customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean transaction with its customer's statistics fitted before the cutoff."""
    c = clean_once(spark, data_dir, RFM_INPUTS)
    stats = stored(fx.customer_stats(before_cutoff(c)), "customer_stats")
    out = fx.attach_customer_stats(c.select("TransactionId", "CustomerId"), stats, row_id="TransactionId")
    return out.select("TransactionId", "CustomerId", *fx.STAT_COLUMNS)


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of evidence of every category of the five encoded columns."""
    return fx.fit_woe(labelled(clean_once(spark, data_dir, WOE_INPUTS)))


def woe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted weight of evidence (before the cutoff) of each clean transaction."""
    rows = labelled(clean_once(spark, data_dir, WOE_INPUTS))
    encoded = fx.attach_woe(rows, fx.fit_woe(before_cutoff(rows)))
    return encoded.select("TransactionId", *[f"{c}_WOE" for c in fx.WOE_COLUMNS])


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and Value with nulls filled by medians fitted before the cutoff."""
    c = clean_once(spark, data_dir, ["Amount", "Value"])
    fit = before_cutoff(c).select(F.col("Amount").cast("double"), F.col("Value").cast("double"))
    q = exact_quantiles(fit, ["Amount", "Value"], [0.5])
    return c.select(
        "TransactionId",
        *[F.coalesce(F.col(x).cast("double"), F.lit(q[x][0.5])).alias(x) for x in ("Amount", "Value")],
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """CurrencyCode and ProductCategory with nulls filled by modes fitted before the cutoff."""
    c = clean_once(spark, data_dir, ["CurrencyCode", "ProductCategory"])
    fit = before_cutoff(c)
    modes = {x: fx.mode_of(fit, x) for x in ("CurrencyCode", "ProductCategory")}
    return c.select("TransactionId", *[F.coalesce(F.col(x), F.lit(m)).alias(x) for x, m in modes.items()])


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount, Value and PricingStrategy standardized over all clean rows, medians filled first."""
    cols = ["Amount", "Value", "PricingStrategy"]
    c = clean_once(spark, data_dir, cols).select("TransactionId", *[F.col(x).cast("double").alias(x) for x in cols])
    q = exact_quantiles(c, cols, [0.5])
    filled = c.select("TransactionId", *[F.coalesce(F.col(x), F.lit(q[x][0.5])).alias(x) for x in cols])
    scale = fit_standard_scale(filled, cols)
    return filled.select("TransactionId", *[standard_scale(F.col(x), *scale[x]).alias(f"{x}_z") for x in cols])


def one_hot_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per clean transaction and fitted currency, flag 1 on a match."""
    c = clean_once(spark, data_dir, ["CurrencyCode"])
    fit = before_cutoff(c)
    mode = fx.mode_of(fit, "CurrencyCode")
    cats = fx.categories_of(fit, "CurrencyCode", mode)
    filled = F.coalesce(F.col("CurrencyCode"), F.lit(mode))
    return c.select(
        "TransactionId",
        F.explode(F.array(*[F.lit(x) for x in cats]) if cats else F.array().cast("array<string>")).alias("category"),
        filled.alias("_code"),
    ).select("TransactionId", "category", F.coalesce((F.col("_code") == F.col("category")).cast("int"), F.lit(0)).alias("flag"))


def feature_label_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw inputs without FraudResult and ReceivedAt, beside the proxy label."""
    rows = labelled(clean_once(sized_session(spark, data_dir), data_dir, PROJECTION_COLUMNS))
    return rows.where(F.col(LABEL).isNotNull()).select(*PROJECTION_COLUMNS, F.col(LABEL).cast("int").alias(LABEL))


def fit_full(spark: SparkSession, data_dir: str) -> tuple[DataFrame, FeatureState]:
    """Labelled clean rows and the feature state fitted on all of them; ``spark`` is a ``feature_session``."""
    rows = labelled_once(spark, data_dir)
    return rows, fit_feature_state(rows)


def matrix(rows: DataFrame, state: FeatureState) -> DataFrame:
    """Model input rows of labelled transactions."""
    return state.transform(rows.where(F.col(LABEL).isNotNull()))


def write_table(df: DataFrame, path: str) -> None:
    """Write a feature table as CSV with a header to a new folder, compressed: its numbers take several times their size as text."""
    df.write.option("header", True).csv(path, compression="gzip")


def feature_schema(names: list[str]) -> str:
    types = {n: ("int" if n.startswith("cat__") or n == LABEL else "double") for n in names}
    return ", ".join(["TransactionId string"] + [f"`{n}` {types[n]}" for n in names])


def read_table(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Read a written feature table back with declared types, never inferred."""
    return spark.read.schema(feature_schema(names)).option("header", True).option("enforceSchema", False).csv(path)


def save_features(rows: DataFrame, state: FeatureState, folder: str) -> None:
    """Write the model input table of labelled transactions, and the state that it was made with, to a new folder."""
    state.save(f"{folder}/state")
    write_table(matrix(rows, state), f"{folder}/features")


def saved_features(spark: SparkSession, folder: str) -> DataFrame:
    """The model input table in ``folder``, its columns in the order of the state beside it."""
    return read_table(spark, f"{folder}/features", FeatureState.load(spark, f"{folder}/state").output_names)


def feature_matrix_fixed_centres(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled model inputs with all state fitted on the full clean table.

    Writes the table (CSV with header) and the fitted state under ``out_dir``
    and returns the table as read back.
    """
    out_dir = out_dir or run_dir(spark, "feature_matrix")
    spark = feature_session(spark)
    save_features(*fit_full(spark, data_dir), out_dir)
    return saved_features(spark, out_dir)


def build_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The labelled model input table from clean raw transactions, written for training."""
    return feature_matrix_fixed_centres(spark, data_dir, out_dir or run_dir(spark, "feature_table"))


FEATURE_TABLE = "feature_table"


def write_feature_table(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Write the model input table, in place of the one written before, and read it back.

    ``tables_dir`` holds the versions of the table, by default in the shared folder.
    """
    tables_dir = tables_dir or f"{shared_dir(spark)}/payrisk/tables"
    spark = feature_session(spark)
    fitted = fit_full(spark, data_dir)
    folder = VersionedTables(spark, tables_dir).replace(FEATURE_TABLE, lambda folder: save_features(*fitted, folder))
    return saved_features(spark, folder)


def scan_feature_table(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """The model input table that ``write_feature_table`` last wrote to ``tables_dir``, with declared types.

    Without ``tables_dir`` the table is written first, for the transactions in ``data_dir``.
    """
    if tables_dir is None:
        return write_feature_table(spark, data_dir, run_dir(spark, "scan_feature_table"))
    spark = feature_session(spark)
    return saved_features(spark, VersionedTables(spark, tables_dir).folder(FEATURE_TABLE))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names and order of the columns the fitted state emits."""
    _, state = fit_full(feature_session(spark), data_dir)
    return spark.createDataFrame(list(enumerate(state.output_names, 1)), "position int, feature_name string")


def feature_state_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save, reload in a new session and transform the labelled rows again."""
    out_dir = run_dir(spark, "feature_state")
    rows, state = fit_full(feature_session(spark), data_dir)
    state.save(f"{out_dir}/state")
    rows.write.parquet(f"{out_dir}/rows")
    fresh = feature_session(spark)
    loaded = FeatureState.load(fresh, f"{out_dir}/state")
    return matrix(fresh.read.parquet(f"{out_dir}/rows"), loaded)


def train_only_feature_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """State fitted on the training transactions only, applied to both splits.

    Returns every labelled row's inputs with its split.
    """
    spark = feature_session(spark)
    rows = labelled_once(spark, data_dir).where(F.col(LABEL).isNotNull())
    split = stratified_split(rows, "TransactionId", LABEL, test_share=0.2, seed=42)
    state = fit_feature_state(split.where(F.col("split") == "train"))
    return state.transform(split, keep=["TransactionId", "split"])


def feature_table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, column types and non-null counts of the written model input table."""
    from payrisk.operators.profiling import table_overview

    return table_overview(write_feature_table(spark, data_dir))


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Information value of each weight-of-evidence column against the proxy label.

    IV = sum over categories of (good share - bad share) * woe, the usual
    ranking of a categorical column's predictive strength.
    """
    woe = fx.fit_woe(labelled(clean_once(spark, data_dir, WOE_INPUTS)))
    per_feature = Window.partitionBy("feature")
    share = (F.col("good") / F.sum("good").over(per_feature)) - (F.col("bad") / F.sum("bad").over(per_feature))
    return (
        woe.withColumn("_iv", share * F.col("woe"))
        .groupBy("feature")
        .agg(F.sum("_iv").alias("information_value"), F.count("*").alias("categories"))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model input has moved since the period that the feature state is fitted on.

    Inputs are taken before standardizing and rounded to six decimals, so that
    sums added up in another order fall into the same bin.
    """
    rows = labelled_once(spark, data_dir)
    numbers, flag = [NUM_PREFIX + c for c in RAW_INPUTS], CURRENCY_PREFIX + "UGX"
    later = F.col("TransactionStartTime") >= F.lit(FIT_CUTOFF).cast("timestamp_ntz")
    inputs = fit_feature_state(before_cutoff(rows)).filled_inputs(rows)
    inputs = stored(inputs.select(later.alias("later"), *[F.round(c, 6).alias(c) for c in numbers], flag), "drift_inputs")
    return stability_index(inputs, "later", decile_edges(inputs.where("not later"), numbers) | {flag: [1.0]})
