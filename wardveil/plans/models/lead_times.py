"""Prediction of vendor lead times in days.

Lead times are skewed and their factors are multiplicative, so the model is additive in log days,
with one effect each for vendor, category and product. Each effect is shrunk towards 0 by adding
pseudo-observations with zero residual, so rare values have little effect and unseen values have
none.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardveil.operators.joins import ColumnNames, lookup_join
from wardveil.sources.scratch import Scratch

# Pseudo-count per factor: the number of lines at which a value's effect is shrunk by half.
SHRINKAGE = {"partner_id": 1, "categ_id": 5, "product_id": 50}

# Vendor effects are refitted after the category effects to account for slow categories.
FITTING_ORDER = ("partner_id", "categ_id", "partner_id", "product_id")


def _to_decimal(value: Column) -> Column:
    """Cast to decimal so that sums are independent of row order, unlike sums of doubles."""
    return value.cast("decimal(24,8)")


def _with_effects(
    df: DataFrame, effects: dict[str, DataFrame], row_id: ColumnNames
) -> DataFrame:
    """Add an ``effect`` column with the sum of each row's factor effects."""
    result = df.withColumn("effect", F.lit(0.0))
    for factor, effect_df in effects.items():
        joined = lookup_join(result, effect_df, factor, row_id, hot_in=df).fillna(
            {"own": 0.0}
        )
        result = joined.withColumn("effect", F.col("effect") + F.col("own")).drop("own")
    return result


@dataclass(frozen=True)
class LeadTimeModel:
    """Fitted mean log lead time (``None`` without training data) and per-factor effects."""

    mean: float | None
    effects: dict[str, DataFrame]

    def predict(self, lines: DataFrame) -> DataFrame:
        """Add ``predicted_days``, the typical lead time for the vendor, category and product."""
        days = F.expm1(F.col("effect") + F.lit(self.mean).cast("double"))
        predicted_days = F.round(F.when(days < 0, 0.0).otherwise(days), 2)
        lines_with_effects = _with_effects(lines, self.effects, "line_id")
        return lines_with_effects.withColumn("predicted_days", predicted_days).drop(
            "effect"
        )


def fit_lead_times(lines: DataFrame, scratch: Scratch) -> LeadTimeModel:
    """Fit the model on lines with a non-null ``days_to_receive``.

    The lines are scanned once and aggregated by vendor, category and product. Each effect is then
    fitted on these aggregates as the shrunken mean residual after subtracting the other effects.
    """
    log_days = F.log1p(F.greatest(F.col("days_to_receive").cast("double"), F.lit(0.0)))
    aggregates = scratch.keep(
        lines.filter(F.col("days_to_receive").isNotNull())
        .groupBy(*SHRINKAGE)
        .agg(
            F.count("*").alias("lines"), F.sum(_to_decimal(log_days)).alias("log_days")
        )
    )
    mean = aggregates.agg(F.sum("log_days").cast("double") / F.sum("lines")).first()[0]
    if mean is None:
        return LeadTimeModel(None, {})

    effects: dict[str, DataFrame] = {}
    residual = _to_decimal(
        F.col("log_days") - F.col("lines") * (mean + F.col("effect"))
    )
    for factor in FITTING_ORDER:
        effects.pop(factor, None)
        factor_effect = F.sum(residual).cast("double") / (
            F.sum("lines") + SHRINKAGE[factor]
        )
        partial_fit = _with_effects(aggregates, effects, list(SHRINKAGE))
        effects[factor] = scratch.keep(
            partial_fit.groupBy(factor).agg(factor_effect.alias("own"))
        )
    return LeadTimeModel(mean, effects)
