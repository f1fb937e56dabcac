"""Entry points that run reports over their default periods and refresh dashboards."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardveil.functions.draws import KeyedRandom
from wardveil.operators import Tables, union_all
from wardveil.plans.defaults import PREVIEW_SECRET, TODAY, preview_target
from wardveil.plans.reports import (
    documents,
    estimates,
    invoicing,
    purchasing,
    sales,
    stock,
)
from wardveil.plans.reports.books import Filters
from wardveil.plans.reports.dashboards import (
    MONTH_DAYS,
    VENDOR_TOP_ORDERS,
    load_report_context,
    refresh_dashboard,
)
from wardveil.plans.reports.panels import TOP_N
from wardveil.sources.store import scan_table, read_tables

# Main product categories and sales channels of the home market.
HOME_MARKET_FILTERS = {
    "country": range(1, 3),
    "category": range(1, 5),
    **dict.fromkeys(("team", "source", "medium"), range(1, 11)),
}


def _refresh_preview(
    spark: SparkSession, name: str, source: str, today: date
) -> Tables:
    return refresh_dashboard(spark, name, source, preview_target(spark), today)


def sales_dashboard(spark: SparkSession, source: str, today: date = TODAY) -> DataFrame:
    """Refresh the sales dashboard and return its period-over-period scorecards."""
    return _refresh_preview(spark, "sales", source, today)["scorecards"]


def sales_dashboard_filtered(
    spark: SparkSession,
    source: str,
    today: date = TODAY,
    filters: Filters = HOME_MARKET_FILTERS,
) -> DataFrame:
    """Refresh the filtered sales dashboard and return its revenue, top customers and top documents.

    All rankings are ordered by amount, with ID as the only tiebreaker.
    """
    dashboard = refresh_dashboard(
        spark, "sales", source, preview_target(spark), today, filters=filters
    )
    dataset = load_report_context(spark, source, today, filters=filters)
    top_documents = sales.sales_top_documents(dataset, by_invoice_status=False)
    customers = dashboard["leaders"].filter("dimension = 'customer'")
    revenue = dashboard["scorecards"].filter("kpi = 'revenue'")
    panels = (
        top_documents.select("kind", "rank_no", "doc_id", "amount_untaxed"),
        customers.select("dimension", "rank_no", "group_id", "revenue"),
        revenue.select("kpi", F.lit(1), F.lit(None), "current_value"),
    )
    return union_all(df.toDF("panel", "rank_no", "item_id", "amount") for df in panels)


def product_dashboard(
    spark: SparkSession, source: str, today: date = TODAY
) -> DataFrame:
    """Refresh the product dashboard and return the best-selling product and category."""
    return _refresh_preview(spark, "product", source, today)["scorecards"]


def purchase_dashboard(
    spark: SparkSession, source: str, today: date = TODAY
) -> DataFrame:
    """Refresh the purchase dashboard and return its period-over-period scorecards."""
    return _refresh_preview(spark, "purchase", source, today)["scorecards"]


def vendor_dashboard(
    spark: SparkSession, source: str, today: date = TODAY
) -> DataFrame:
    """Refresh the vendor dashboard and return all vendors ranked by spend."""
    return _refresh_preview(spark, "vendor", source, today)["chart"]


def invoice_dashboard(
    spark: SparkSession, source: str, today: date = TODAY
) -> DataFrame:
    """Refresh the invoicing dashboard and return the invoiced and unpaid amounts."""
    return _refresh_preview(spark, "invoice", source, today)["scorecards"]


def stock_dashboard(spark: SparkSession, source: str) -> DataFrame:
    """Refresh the inventory dashboard and return the stock value and quantity per location."""
    panels = _refresh_preview(spark, "stock", source, TODAY)
    inventory_value = panels["scorecards"].withColumn("panel", F.lit("inventory_value"))
    locations = panels["chart"].select(F.lit("location").alias("panel"), "*")
    return locations.unionByName(inventory_value, allowMissingColumns=True)


def sales_leaders(spark: SparkSession, source: str, today: date = TODAY) -> DataFrame:
    """Return the top ten groups by revenue per sales dimension over the last 90 days."""
    return sales.sales_leaders(load_report_context(spark, source, today))


def sales_monthly(spark: SparkSession, source: str, today: date = TODAY) -> DataFrame:
    """Return confirmed revenue per month, for all time and for the last 90 days."""
    return sales.compute_monthly_revenue(load_report_context(spark, source, today))


def sales_top_documents(
    spark: SparkSession, source: str, today: date = TODAY
) -> DataFrame:
    """Return the ten largest quotations and the ten largest orders of the last 90 days."""
    return sales.sales_top_documents(load_report_context(spark, source, today))


def product_sales(spark: SparkSession, source: str, today: date = TODAY) -> DataFrame:
    """Return the top ten products and categories of the last 30 days."""
    dataset = load_report_context(spark, source, today, MONTH_DAYS)
    return sales.product_sales(dataset, sales.aggregate_product_sales(dataset))


def masked_customer_revenue(
    spark: SparkSession, source: str, secret: str = PREVIEW_SECRET
) -> DataFrame:
    """Return all-time revenue per patient, with masked identifiers."""
    return sales.compute_masked_customer_revenue(
        load_report_context(spark, source, TODAY), KeyedRandom(secret)
    )


def purchase_leaders(
    spark: SparkSession, source: str, today: date = TODAY
) -> DataFrame:
    """Return the top ten groups by spend per purchase dimension over the last 90 days."""
    return purchasing.purchase_leaders(load_report_context(spark, source, today))


def purchase_monthly(
    spark: SparkSession, source: str, today: date = TODAY
) -> DataFrame:
    """Return confirmed spend per month, for all time and for the last 90 days."""
    return purchasing.compute_monthly_spend(load_report_context(spark, source, today))


def purchase_top_documents(
    spark: SparkSession, source: str, today: date = TODAY
) -> DataFrame:
    """Return the ten largest requests and the forty largest purchase orders of the last 90 days."""
    dataset = load_report_context(spark, source, today)
    return purchasing.purchase_top_documents(
        dataset, request=TOP_N, order=VENDOR_TOP_ORDERS
    )


def late_receipts(spark: SparkSession, source: str, today: date = TODAY) -> DataFrame:
    """Return the ten oldest late deliveries scheduled in the last 90 days."""
    return purchasing.late_receipts(load_report_context(spark, source, today))


def invoice_shares(spark: SparkSession, source: str, today: date = TODAY) -> DataFrame:
    """Return the top ten per invoice dimension over the last 90 days, with shares of the total."""
    return invoicing.invoice_shares(load_report_context(spark, source, today))


def invoice_monthly(spark: SparkSession, source: str, today: date = TODAY) -> DataFrame:
    """Return monthly customer invoice totals net of refunds, for all time and the last 90 days."""
    return invoicing.invoice_monthly(load_report_context(spark, source, today))


def top_invoices(spark: SparkSession, source: str, today: date = TODAY) -> DataFrame:
    """Return the ten largest customer invoices of the last 90 days."""
    return invoicing.top_invoices(load_report_context(spark, source, today))


def days_sales_outstanding(
    spark: SparkSession, source: str, today: date = TODAY
) -> DataFrame:
    """Return the current year's receivables, expressed in days of gross profit."""
    return invoicing.days_sales_outstanding(load_report_context(spark, source, today))


def stock_on_hand(spark: SparkSession, source: str) -> DataFrame:
    """Return the top locations, products and lots by on-hand quantity."""
    return stock.stock_on_hand(load_report_context(spark, source, TODAY))


def filter_documents_by_relation(
    spark: SparkSession,
    source: str,
    today: date = TODAY,
    categories: Collection[str] = ("Medicines", "Surgical supplies"),
    countries: Collection[str] = ("Velmora", "Okrevia"),
) -> DataFrame:
    """Filter the last 90 days' documents by partner country and by the category of any line."""
    names_by_dimension = {"country": countries, "category": categories}
    return documents.filter_documents_by_names(
        load_report_context(spark, source, today), names_by_dimension
    )


def reconcile_document_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return the documents that cause mismatches between a dashboard's lists and its totals."""
    tables = read_tables(spark, source, ["erp_document", "erp_line"])
    return documents.reconcile_totals(tables["erp_document"], tables["erp_line"])


def approx_sales_reach(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct order and customer counts per category, by month and for all time."""
    return estimates.estimate_distinct_sales_counts(
        scan_table(spark, source, "erp_line")
    )


def approx_lead_time_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of days to receive per vendor."""
    return estimates.estimate_lead_time_percentiles(
        scan_table(spark, source, "erp_line")
    )
