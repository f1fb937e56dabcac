"""Reports on purchase orders, vendors and incoming deliveries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardveil.functions.conditions import any_of, first_label, first_match
from wardveil.functions.dates import as_timestamp_ntz
from wardveil.functions.measures import divide_rounding_up, safe_divide, total
from wardveil.operators.joins import lookup_join
from wardveil.operators.masks import suppress_columns
from wardveil.operators.numbering import allocate_ids
from wardveil.operators.ranking import (
    explode_dimensions,
    get_top_records_per_group,
    get_top_records,
)
from wardveil.plans.reports import panels
from wardveil.plans.reports.books import (
    TRANSFER_LINE,
    ErpDataset,
    dimension_columns,
    is_confirmed,
)
from wardveil.sources.scratch import Scratch

PURCHASE_DIMENSIONS = ("country", "vendor", "category", "product", "buyer")
VENDOR_DIMENSIONS = ("country", "vendor", "buyer")

LEAD_TIMES = ("days_to_receive", "days_to_confirm")

# Document states to include and date column to display, by document kind.
LISTED_STATES = {
    "request": ("draft", "sent", "to approve"),
    "order": ("purchase", "done"),
}
DISPLAY_DATE_COLUMNS = {"request": "create_date", "order": "date_approve"}

TRANSFER_LINE_DIMENSIONS = ("product", "category")
OPEN_TRANSFER_STATES = ("assigned", "waiting", "confirmed")


def compute_purchase_kpis(dataset: ErpDataset) -> DataFrame:
    """Compare spend, order and lead time KPIs with the previous period, across all states."""
    documents = (
        panels.filter_comparison_periods(dataset.lines("purchase"), dataset.period)
        .groupBy("is_current", "doc_id")
        .agg(
            F.count("*").alias("lines"),
            *(total(name).alias(name) for name in ("amount", "quantity", *LEAD_TIMES)),
            *(F.count(name).alias(f"{name}_known") for name in LEAD_TIMES),
        )
    )

    def build_kpis(in_period: Column) -> dict[str, Column]:
        spend = total("amount", in_period)
        order_count = F.count_if(in_period & F.col("doc_id").isNotNull())
        avg_lead_times = {
            name: divide_rounding_up(
                total(name, in_period), total(f"{name}_known", in_period)
            )
            for name in LEAD_TIMES
        }
        return {
            "spend": spend,
            "orders": order_count,
            "lines": total("lines", in_period),
            "quantity": total("quantity", in_period),
            "average_order": safe_divide(spend, order_count),
            **avg_lead_times,
        }

    return panels.scorecards(documents, build_kpis)


def purchase_leaders(
    dataset: ErpDataset, dimensions: Sequence[str] = PURCHASE_DIMENSIONS
) -> DataFrame:
    """Return the top ten by spend per dimension, suppressing quantity for countries and vendors."""
    measures = {"quantity": total("quantity"), "spend": total("amount")}
    lines = dataset.period_lines("purchase")
    top_groups = panels.leaders(
        dataset, lines, dimensions, measures, by="spend", keep_null=["vendor"]
    )
    return suppress_columns(
        top_groups, ["quantity"], F.col("dimension").isin("country", "vendor")
    )


def compute_monthly_spend(dataset: ErpDataset) -> DataFrame:
    """Aggregate confirmed spend by month."""
    return panels.aggregate_monthly(
        dataset.lines("purchase").filter(is_confirmed()), dataset.period, "spend"
    )


def purchase_top_documents(dataset: ErpDataset, **limits: int) -> DataFrame:
    """Return the top documents by amount, with a limit per kind, e.g. ``request=10, order=40``."""
    state_filters = {
        kind: F.col("doc_state").isin(*LISTED_STATES[kind]) for kind in limits
    }
    documents = dataset.documents("purchase", any_of(state_filters.values()))
    classified = documents.withColumns(
        {
            "kind": first_label(state_filters),
            "shown_date": first_match(
                [(state_filters[k], F.col(DISPLAY_DATE_COLUMNS[k])) for k in limits]
            ),
            "length": first_match(
                [(state_filters[kind], limit) for kind, limit in limits.items()]
            ),
        }
    )
    order_by = [F.desc_nulls_last("amount_untaxed"), "doc_id"]
    top_documents = get_top_records_per_group(
        classified, "kind", order_by, max(limits.values())
    ).filter("rank_no <= length")
    header_columns = (
        "doc_id",
        "doc_name",
        "shown_date",
        "partner_name",
        "user_id",
        "amount_untaxed",
    )
    return panels.select_document_columns(
        dataset, top_documents, "kind", "rank_no", *header_columns
    )


def _get_late_transfers(dataset: ErpDataset) -> DataFrame:
    """Return the period's open incoming transfers that are overdue or have a deadline issue."""
    today = as_timestamp_ntz(dataset.period.last_day)
    is_open = (F.col("picking_type") == "incoming") & F.col("doc_state").isin(
        *OPEN_TRANSFER_STATES
    )
    is_overdue = (F.col("date_deadline") < today) | (F.col("scheduled_date") < today)
    is_late = is_open & (is_overdue | F.col("has_deadline_issue"))
    return dataset.documents("transfer", is_late, "scheduled_date")


def late_receipts(dataset: ErpDataset) -> DataFrame:
    """Return the ten oldest late deliveries."""
    columns = (
        "doc_id",
        "doc_name",
        "doc_date",
        "scheduled_date",
        "partner_id",
        "user_id",
    )
    return get_top_records(
        _get_late_transfers(dataset).select(*columns),
        ["doc_date", "doc_id"],
        panels.TOP_N,
    )


def late_receipts_by_product(dataset: ErpDataset) -> DataFrame:
    """Return the ten oldest late deliveries and the total late count per product and category."""
    late_transfers = _get_late_transfers(dataset).select("doc_id", "doc_date")
    lines = dataset.table(TRANSFER_LINE).select("doc_id", "product_id")
    categories = (
        dataset.entries("product")
        .select("row_id", "ref_id")
        .toDF("product_id", "categ_id")
    )
    late_lines = lookup_join(
        lines.join(late_transfers, "doc_id"), categories, "product_id", "doc_id"
    )
    group_transfers = (
        explode_dimensions(late_lines, dimension_columns(TRANSFER_LINE_DIMENSIONS))
        .filter("group_id is not null")
        .select(F.struct("dimension", "group_id").alias("group"), "doc_id", "doc_date")
        .distinct()
    )
    counts = group_transfers.groupBy("group").agg(F.count("*").alias("late_count"))
    oldest = get_top_records_per_group(
        group_transfers, "group", ["doc_date", "doc_id"], panels.TOP_N
    )
    return oldest.join(counts, "group").select(
        "group.*", *oldest.columns[1:], "late_count"
    )


def rank_vendors_by_spend(dataset: ErpDataset, scratch: Scratch) -> DataFrame:
    """Rank all vendors in the period by spend. Lines with a null vendor form one group."""
    vendor_spend = (
        dataset.period_lines("purchase")
        .groupBy("partner_id")
        .agg(F.count_distinct("doc_id").alias("orders"), total("amount").alias("spend"))
        .join(
            dataset.table("res_partner").select("partner_id", "partner_name"),
            "partner_id",
            "left",
        )
    )
    order_by = [F.desc("spend"), F.asc_nulls_last("partner_id")]
    ranked = allocate_ids(vendor_spend, "rank_no", order_by, scratch)
    return panels.shown(
        ranked, "rank_no", "partner_id", "partner_name", "orders", "spend"
    )
