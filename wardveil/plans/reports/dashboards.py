"""Definitions of the six dashboards, and the dashboard refresh job."""

import logging
from collections.abc import Callable, Collection
from datetime import date
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardveil.errors import JobError, require_settings
from wardveil.functions.dates import Period
from wardveil.operators import Tables
from wardveil.plans.reports import invoicing, purchasing, sales, stock
from wardveil.plans.reports.books import TRANSFER_LINE, ErpDataset, Filters
from wardveil.plans.reports.panels import TOP_N
from wardveil.sources.scratch import Scratch
from wardveil.sources.store import Store, write_tables

log = logging.getLogger(__name__)

MONTH_DAYS = 30
QUARTER_DAYS = 90

VENDOR_KPIS = ("spend", "orders", "lines", "quantity", "days_to_receive")
VENDOR_TOP_ORDERS = 40


def _build_sales_dashboard(books: ErpDataset, _: Scratch) -> Tables:
    return {
        "scorecards": sales.compute_sales_kpis(books),
        "leaders": sales.sales_leaders(books),
        "chart": sales.compute_monthly_revenue(books),
        "top_documents": sales.sales_top_documents(books),
    }


def _build_product_dashboard(books: ErpDataset, scratch: Scratch) -> Tables:
    product_sales_df = scratch.keep(sales.aggregate_product_sales(books))
    return {
        "scorecards": sales.get_best_sellers(books, product_sales_df),
        "leaders": sales.product_sales(books, product_sales_df),
        "chart": sales.build_product_chart(books, product_sales_df),
    }


def _build_receipt_tables(books: ErpDataset) -> Tables:
    return {
        "late_receipts": purchasing.late_receipts(books),
        "late_receipts_by_product": purchasing.late_receipts_by_product(books),
    }


def _build_purchase_panels(books: ErpDataset, _: Scratch) -> Tables:
    base_panels = {
        "scorecards": purchasing.compute_purchase_kpis(books),
        "leaders": purchasing.purchase_leaders(books),
        "chart": purchasing.compute_monthly_spend(books),
        "top_documents": purchasing.purchase_top_documents(
            books, request=TOP_N, order=TOP_N
        ),
    }
    if TRANSFER_LINE in books.names:
        return base_panels | _build_receipt_tables(books)
    if books.chosen(purchasing.TRANSFER_LINE_DIMENSIONS):
        log.warning(
            "No late receipts are shown: filtering them by product needs %s",
            TRANSFER_LINE,
        )
        return base_panels
    return base_panels | {"late_receipts": purchasing.late_receipts(books)}


def _build_vendor_panels(books: ErpDataset, scratch: Scratch) -> Tables:
    return {
        "scorecards": purchasing.compute_purchase_kpis(books).filter(
            F.col("kpi").isin(*VENDOR_KPIS)
        ),
        "leaders": purchasing.purchase_leaders(books, purchasing.VENDOR_DIMENSIONS),
        "chart": purchasing.rank_vendors_by_spend(books, scratch),
        "top_documents": purchasing.purchase_top_documents(
            books, order=VENDOR_TOP_ORDERS
        ),
    }


def _build_invoice_panels(books: ErpDataset, _: Scratch) -> Tables:
    return {
        "scorecards": invoicing.compute_invoice_kpis(books),
        "days_sales_outstanding": invoicing.days_sales_outstanding(books),
        "leaders": invoicing.invoice_shares(books),
        "chart": invoicing.invoice_monthly(books),
        "top_documents": invoicing.top_invoices(books),
    }


def _build_stock_panels(books: ErpDataset, _: Scratch) -> Tables:
    return {
        "scorecards": stock.inventory_value(books),
        "leaders": stock.stock_on_hand(books),
        "chart": stock.aggregate_stock_by_location(books),
    }


class Dashboard(NamedTuple):
    """A dashboard's panel builder, supported filter dimensions and default period in days."""

    panels: Callable[[ErpDataset, Scratch], Tables]
    filters: tuple[str, ...]
    days: int = QUARTER_DAYS


DASHBOARDS = {
    "sales": Dashboard(_build_sales_dashboard, sales.SALES_DIMENSIONS),
    "product": Dashboard(
        _build_product_dashboard, sales.PRODUCT_DIMENSIONS, MONTH_DAYS
    ),
    "purchase": Dashboard(_build_purchase_panels, purchasing.PURCHASE_DIMENSIONS),
    "vendor": Dashboard(_build_vendor_panels, purchasing.VENDOR_DIMENSIONS),
    "invoice": Dashboard(_build_invoice_panels, invoicing.INVOICE_DIMENSIONS),
    "stock": Dashboard(_build_stock_panels, stock.STOCK_DIMENSIONS),
}


def load_report_context(
    spark: SparkSession,
    source: str,
    today: date,
    days: int = QUARTER_DAYS,
    filters: Filters | None = None,
) -> ErpDataset:
    """Load the ERP dataset from ``source`` for a period of ``days`` days ending on ``today``."""
    store = Store(spark, source)
    return ErpDataset(
        cache(store.read), Period(today, days), filters or {}, store.names
    )


def build_late_receipt_panels(
    transfers_df: DataFrame,
    lines_df: DataFrame,
    master_data: DataFrame,
    today: date,
    days: int = QUARTER_DAYS,
    products: Collection[int] = (),
    categories: Collection[int] = (),
) -> Tables:
    """Build the purchase dashboard's two late receipt panels from transfers and their lines.

    ``lines_df`` must have ``line_id``, the transfer's ``doc_id`` and ``product_id``. A transfer
    matches a filter if any of its lines does.
    """
    tables = {
        "erp_document": transfers_df,
        TRANSFER_LINE: lines_df,
        "master_data": master_data,
    }
    filters = {"product": products, "category": categories}
    return _build_receipt_tables(
        ErpDataset(tables.__getitem__, Period(today, days), filters, tables)
    )


def refresh_dashboard(
    spark: SparkSession,
    name: str,
    source: str,
    target: str,
    today: date,
    days: int | None = None,
    filters: Filters | None = None,
) -> Tables:
    """Compute all panels of a dashboard concurrently, publish them together and return them."""
    require_settings(source=source, target=target)
    dashboard = DASHBOARDS[name]
    unknown_filters = sorted(set(filters or {}) - set(dashboard.filters))
    if unknown_filters:
        raise JobError(
            f"the {name} dashboard has no filter {', '.join(unknown_filters)}"
        )
    dataset = load_report_context(
        spark, source, today, dashboard.days if days is None else days, filters
    )
    with Scratch(spark) as scratch:
        return write_tables(spark, dashboard.panels(dataset, scratch), target)
