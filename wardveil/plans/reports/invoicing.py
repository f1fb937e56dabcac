"""Reports on invoices and receivables."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardveil.functions.dates import as_timestamp_ntz
from wardveil.functions.measures import divide_rounding_half_up, safe_divide, total
from wardveil.operators.joins import lookup_join
from wardveil.operators.ranking import (
    aggregate_by_dimensions,
    add_share_of_total,
    get_top_groups,
    get_top_records_per_group,
)
from wardveil.plans.reports import panels
from wardveil.plans.reports.books import ErpDataset, dimension_columns

INVOICE_DIMENSIONS = ("category", "country", "product", "salesperson")

DAYS_PER_YEAR = 365


def _is_issued() -> Column:
    return ~F.col("doc_state").isin("draft", "cancel")


def _is_issued_to_customer() -> Column:
    return _is_issued() & F.col("move_type").isin("out_invoice", "out_refund")


def compute_invoice_kpis(dataset: ErpDataset) -> DataFrame:
    """Return one row of customer invoice KPIs: total net of refunds, count, average, fully unpaid."""
    invoiced_amount = total("amount")
    invoice_count = F.count_distinct("doc_id")
    return panels.shown(
        dataset.period_lines("invoice")
        .filter(_is_issued_to_customer())
        .agg(
            invoiced_amount.alias("invoiced"),
            invoice_count.alias("invoices"),
            safe_divide(invoiced_amount, invoice_count).alias("average_invoice"),
            total("amount", F.col("payment_state") == "not_paid").alias("unpaid"),
        )
    )


def invoice_shares(dataset: ErpDataset) -> DataFrame:
    """Return each dimension's top ten by amount with share of total, excluding negative lines."""
    lines_df = dataset.period_lines("invoice").filter(
        _is_issued() & (F.col("amount") >= 0)
    )
    measures = {"amount": total("amount")}
    totals_df = aggregate_by_dimensions(
        lines_df, dimension_columns(INVOICE_DIMENSIONS), measures
    )
    top_df = get_top_groups(totals_df, "amount", panels.TOP_N)
    return panels.shown(add_share_of_total(top_df, totals_df, "amount", "amount_share"))


def invoice_monthly(dataset: ErpDataset) -> DataFrame:
    """Return monthly customer invoice totals, net of refunds."""
    lines_df = dataset.lines("invoice").filter(_is_issued_to_customer())
    return panels.aggregate_monthly(lines_df, dataset.period, "invoiced")


def top_invoices(dataset: ErpDataset) -> DataFrame:
    """Return the top ten customer invoices by total, in any state, with their untaxed amounts."""
    invoices_df = dataset.documents("invoice", F.col("move_type") == "out_invoice")
    order_by = [F.desc_nulls_last("amount_total"), "doc_id"]
    top_df = get_top_records_per_group(invoices_df, "move_type", order_by, panels.TOP_N)
    header_columns = ("doc_id", "doc_name", "doc_date", "doc_state", "payment_state")
    return panels.select_document_columns(
        dataset, top_df, "rank_no", *header_columns, "partner_name", "amount_untaxed"
    )


def days_sales_outstanding(dataset: ErpDataset) -> DataFrame:
    """Compute DSO as receivables in days of the year's gross profit, ignoring dimension filters.

    Receivables are cumulative through year end; income and direct cost cover that year only.
    """
    year = dataset.period.last_day.year
    account_types_df = dataset.entries("ledger_account").select(
        F.col("row_id").alias("ledger_account_id"),
        F.col("entry_value").alias("account_type"),
    )
    net_debit = F.coalesce("debit", F.lit(0)) - F.coalesce("credit", F.lit(0))
    balances_df = (
        dataset.lines("ledger", only=())
        .filter(F.col("doc_state") == "posted")
        .filter(F.col("line_date") < as_timestamp_ntz(date(year + 1, 1, 1)))
        .groupBy("ledger_account_id")
        .agg(
            total(net_debit).alias("to_date"),
            total(
                net_debit, F.col("line_date") >= as_timestamp_ntz(date(year, 1, 1))
            ).alias("in_year"),
        )
    )
    account_type = F.col("account_type")
    totals_df = lookup_join(
        balances_df, account_types_df, "ledger_account_id", "ledger_account_id"
    ).agg(
        F.lit(year).alias("fiscal_year"),
        total("to_date", account_type == "asset_receivable").alias("receivable"),
        (-total("in_year", account_type == "income")).alias("income"),
        total("in_year", account_type == "expense_direct_cost").alias("direct_cost"),
    )
    gross_profit = F.col("income") - F.col("direct_cost")
    dso_days = divide_rounding_half_up(
        F.col("receivable") * DAYS_PER_YEAR, gross_profit
    )
    return panels.shown(totals_df.withColumn("dso_days", dso_days))
