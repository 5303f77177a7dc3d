"""The fitted feature state: everything needed to turn clean transactions into
the 17 model inputs, fitted once and applied to any later rows.

Fitting reads the rows a few times: customer statistics (one grouped pass),
weight of evidence (one grouped pass over five stacked columns), currency mode
and categories, then the 16 raw inputs are stored once and
their medians (exact, by histogram refinement) and mean and scale (one pass)
are fitted on it. Applying the state is a projection plus joins on
CustomerId and on the encoded categories.

The state saves to a folder: scalar parameters as one JSON document, weight of
evidence and customer statistics as Parquet. Both are written and read
through Spark, so the folder may live on any file system the cluster reads.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import features as fx
from payrisk.operators.quantiles import exact_quantiles
from payrisk.operators.running import stored
from payrisk.operators.scaling import fit_standard_scale, standard_scale

BASE_NUMERIC = ["Amount", "Value", "PricingStrategy"]
RAW_INPUTS = BASE_NUMERIC + fx.STAT_COLUMNS + fx.DATE_PARTS + [f"{c}_WOE" for c in fx.WOE_COLUMNS]
NUM_PREFIX = "num__"
CURRENCY_PREFIX = "cat__CurrencyCode_"
LABEL = "is_high_risk"
FEATURE_INPUTS = ["TransactionId", "CustomerId", "CurrencyCode", *fx.WOE_COLUMNS, "Amount", "Value", "TransactionStartTime", "PricingStrategy"]


@dataclass
class FeatureState:
    medians: dict[str, float | None]
    scale: dict[str, tuple[float | None, float]]
    currency_mode: str | None
    currencies: list[str]
    woe: DataFrame
    customer_stats: DataFrame
    extra: dict = field(default_factory=dict)

    @property
    def input_names(self) -> list[str]:
        """Model inputs in emitted order."""
        return [NUM_PREFIX + c for c in RAW_INPUTS] + [CURRENCY_PREFIX + c for c in self.currencies]

    @property
    def output_names(self) -> list[str]:
        return self.input_names + [LABEL]

    def raw_inputs(self, df: DataFrame) -> DataFrame:
        """The 16 unscaled inputs beside the original columns."""
        x = df.withColumns(fx.date_parts())
        return fx.attach_woe(fx.attach_customer_stats(x, self.customer_stats, row_id="TransactionId"), self.woe)

    def filled_inputs(self, df: DataFrame) -> DataFrame:
        """The 17 unscaled inputs under their emitted names, medians and mode filled in, beside the original columns."""
        x = self.raw_inputs(df)
        nums = {NUM_PREFIX + c: F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c])) for c in RAW_INPUTS}
        currency = F.coalesce(F.col("CurrencyCode"), F.lit(self.currency_mode))
        return x.withColumns(nums | fx.one_hot(currency, ["UGX"], CURRENCY_PREFIX))

    def transform(self, df: DataFrame, keep: list[str] | None = None, currencies: list[str] | None = None) -> DataFrame:
        """``keep`` columns, the model inputs, and the label when ``df`` has it.

        ``currencies`` names the ones to encode, by default all fitted. Currencies may
        differ only in case; ``df`` is then of a ``feature_session``.
        """
        keep = ["TransactionId"] if keep is None else keep
        x = self.raw_inputs(df)
        nums = [
            standard_scale(F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c])), *self.scale[c]).alias(NUM_PREFIX + c)
            for c in RAW_INPUTS
        ]
        currency = F.coalesce(F.col("CurrencyCode"), F.lit(self.currency_mode))
        cats = [v.alias(k) for k, v in fx.one_hot(currency, self.currencies if currencies is None else currencies, CURRENCY_PREFIX).items()]
        label = [F.col(LABEL).cast("int").alias(LABEL)] if LABEL in df.columns else []
        return x.select(*[F.col(f"`{c}`") for c in keep], *nums, *cats, *label)

    def to_json(self) -> str:
        return json.dumps(
            {
                "medians": self.medians,
                "scale": {k: list(v) for k, v in self.scale.items()},
                "currency_mode": self.currency_mode,
                "currencies": self.currencies,
                "output_names": self.output_names,
                "extra": self.extra,
            }
        )

    def save(self, path: str) -> None:
        """Write the state to ``path``, a folder that does not hold one yet."""
        spark = self.customer_stats.sparkSession
        spark.createDataFrame([(self.to_json(),)], "value string").coalesce(1).write.text(f"{path}/params")
        self.customer_stats.write.parquet(f"{path}/customer_stats")
        self.woe.write.parquet(f"{path}/woe")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureState":
        text = "".join(r["value"] for r in spark.read.text(f"{path}/params").collect())
        p = json.loads(text)
        return cls(
            medians=p["medians"],
            scale={k: (v[0], v[1]) for k, v in p["scale"].items()},
            currency_mode=p["currency_mode"],
            currencies=p["currencies"],
            woe=spark.read.parquet(f"{path}/woe"),
            customer_stats=spark.read.parquet(f"{path}/customer_stats"),
            extra=p.get("extra", {}),
        )


def fit_feature_state(rows: DataFrame, label_col: str = LABEL) -> FeatureState:
    """Fit the state on ``rows``: clean transactions with ``label_col`` (null allowed).

    Weight of evidence uses the rows with a label; everything else uses all rows.
    """
    stats = stored(fx.customer_stats(rows), "customer_stats")
    woe = fx.fit_woe(rows, fx.WOE_COLUMNS, label_col)
    mode = fx.mode_of(rows, "CurrencyCode")
    currencies = fx.categories_of(rows, "CurrencyCode", mode)
    partial = FeatureState({}, {}, mode, currencies, woe, stats)
    raw = stored(partial.raw_inputs(rows).select(*[F.col(c).cast("double").alias(c) for c in RAW_INPUTS]), "raw_inputs")
    q = exact_quantiles(raw, RAW_INPUTS, [0.5])
    medians = {c: q[c][0.5] for c in RAW_INPUTS}
    filled = raw.select(*[F.coalesce(F.col(c), F.lit(medians[c])).alias(c) for c in RAW_INPUTS])
    scale = fit_standard_scale(filled, RAW_INPUTS)
    return FeatureState(medians, scale, mode, currencies, woe, stats)
