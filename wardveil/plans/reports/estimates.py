"""Approximate reports using sketches, which shuffle a few kilobytes per group, not every value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardveil.functions.measures import distinct_sketch
from wardveil.plans.reports.books import confirmed_sales, filter_facts
from wardveil.plans.reports.panels import month_start

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000


def estimate_distinct_sales_counts(lines_df: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers per category, for each month and for ``all`` time.

    All-time estimates come from merging the monthly HLL sketches, so each line is read once.
    """
    distinct_columns = {"approx_orders": "doc_id", "approx_customers": "partner_id"}
    monthly_sketches_df = (
        confirmed_sales(lines_df)
        .filter(F.col("line_date").isNotNull() & F.col("categ_id").isNotNull())
        .groupBy("categ_id", month_start())
        .agg(
            F.count("*").alias("line_count"),
            *(
                distinct_sketch(column).alias(name)
                for name, column in distinct_columns.items()
            ),
        )
    )
    spans = F.array(F.date_format("month_start", "yyyy-MM"), F.lit("all"))
    return (
        monthly_sketches_df.withColumn("span", F.explode(spans))
        .groupBy("categ_id", "span")
        .agg(
            F.sum("line_count").alias("line_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in distinct_columns
            ),
        )
    )


def estimate_lead_time_percentiles(lines_df: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 lead times in days per vendor, to show delays an average hides."""
    lead_time_days = F.col("days_to_receive").cast("double")
    quantiles = F.percentile_approx(
        lead_time_days, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_facts(lines_df, "purchase")
        .filter(F.col("days_to_receive").isNotNull())
        .groupBy("partner_id")
        .agg(
            F.count("*").alias("line_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
