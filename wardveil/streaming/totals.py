"""Streaming aggregations that maintain small summary tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardveil.functions.measures import total
from wardveil.plans.reports.books import confirmed_sales, filter_facts
from wardveil.plans.reports.panels import month_start, shown
from wardveil.plans.reports.stock import get_storable_products
from wardveil.streaming.repeats import with_first_seen_markers
from wardveil.streaming.runner import upsert_stream

SALES_TOTALS_TABLE = "sales_totals"
INVENTORY_VALUE_TABLE = "inventory_value"
EVENT_ACTIVITY_TABLE = "event_activity"


def _row_count() -> Column:
    return F.count_if(F.col("marker").isNull())


def track_sales(
    erp_line: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Aggregate confirmed sales lines, distinct orders, units and revenue by month and category."""
    keys = ["month_start", "categ_id"]
    dated_sales_df = confirmed_sales(erp_line).filter(F.col("line_date").isNotNull())
    lines_df = dated_sales_df.select(
        month_start(), "categ_id", "doc_id", "quantity", "amount"
    )
    totals_df = (
        with_first_seen_markers(lines_df, keys, "doc_id")
        .groupBy(*keys)
        .agg(
            _row_count().alias("line_count"),
            F.count("marker").alias("orders"),
            total("quantity").alias("units"),
            total("amount").alias("revenue"),
        )
    )
    return upsert_stream(shown(totals_df), target, SALES_TOTALS_TABLE, keys, interval)


def track_inventory(
    erp_line: DataFrame,
    master_data: DataFrame,
    target: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the quantity, stock value and latest entry date for each storable product."""
    measures = {
        "entries": F.count("*"),
        "quantity": total("quantity"),
        "stock_value": total("amount"),
        "last_entry": F.max("line_date"),
    }
    totals_df = (
        filter_facts(erp_line, "valuation")
        .groupBy("product_id")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(get_storable_products(master_data), "product_id")
    )
    inventory_df = shown(totals_df, "product_id", "label", *measures)
    return upsert_stream(
        inventory_df, target, INVENTORY_VALUE_TABLE, ["product_id"], interval
    )


def track_events(
    events: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain counts of distinct events and redeliveries by day, database and category."""
    keys = ["event_day", "db_name", "category"]
    dated_events_df = events.withColumn("event_day", F.col("event_time").cast("date"))
    activity_df = (
        with_first_seen_markers(
            dated_events_df.select(*keys, "event_id", "event_time"), keys, "event_id"
        )
        .groupBy(*keys)
        .agg(
            F.count("marker").alias("event_count"),
            (_row_count() - F.count("marker")).alias("redeliveries"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )
    return upsert_stream(activity_df, target, EVENT_ACTIVITY_TABLE, keys, interval)
