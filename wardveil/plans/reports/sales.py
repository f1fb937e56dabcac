"""Reports on quotations, sales orders and product sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardveil.functions.draws import KeyedRandom
from wardveil.functions.measures import safe_divide, total
from wardveil.operators.joins import lookup_join
from wardveil.operators.ranking import (
    aggregate_by_dimensions,
    get_top_groups,
    get_top_records_per_group,
)
from wardveil.plans.masking.clinical import with_new_identifier
from wardveil.plans.reports import panels
from wardveil.plans.reports.books import (
    QUOTATION_STATES,
    ErpDataset,
    dimension_columns,
    is_confirmed,
)

SALES_DIMENSIONS = (
    "category",
    "customer",
    "country",
    "product",
    "team",
    "salesperson",
    "source",
    "medium",
)
PRODUCT_DIMENSIONS = ("product", "category")


def compute_sales_kpis(dataset: ErpDataset) -> DataFrame:
    """Compare quotations, open orders, revenue and average order value with the previous period."""
    documents = (
        panels.filter_comparison_periods(
            dataset.lines_by_relation("sale"), dataset.period
        )
        .filter(F.col("doc_state").isin("sale", *QUOTATION_STATES))
        .groupBy("is_current", "doc_state", "doc_id")
        .agg(total("amount").alias("amount"))
    )

    def build_kpis(in_period: Column) -> dict[str, Column]:
        is_order = F.col("doc_state") == "sale"
        is_period_document = in_period & F.col("doc_id").isNotNull()
        order_count = F.count_if(is_period_document & is_order)
        revenue = total("amount", in_period & is_order)
        return {
            "quotations": F.count_if(is_period_document & ~is_order),
            "orders": order_count,
            "revenue": revenue,
            "average_order": safe_divide(revenue, order_count),
        }

    return panels.scorecards(documents, build_kpis)


def sales_leaders(dataset: ErpDataset) -> DataFrame:
    """Return the top ten groups by confirmed revenue per sales dimension."""
    measures = {"revenue": total("amount")}
    lines = dataset.period_lines("sale").filter(is_confirmed())
    return panels.leaders(dataset, lines, SALES_DIMENSIONS, measures, by="revenue")


def compute_monthly_revenue(dataset: ErpDataset) -> DataFrame:
    """Aggregate confirmed revenue by month."""
    return panels.aggregate_monthly(
        dataset.lines("sale").filter(is_confirmed()), dataset.period, "revenue"
    )


def sales_top_documents(
    dataset: ErpDataset, by_invoice_status: bool = True
) -> DataFrame:
    """Return the ten largest quotations and the ten largest orders.

    If ``by_invoice_status`` is set, ties between orders are broken by invoice status before ID.
    """
    documents = dataset.documents("sale", F.col("doc_state") != "cancel")
    classified = documents.withColumn(
        "kind", F.when(is_confirmed(), "order").otherwise("quotation")
    )
    order_by = [
        F.desc_nulls_last("amount_untaxed"),
        F.when(
            is_confirmed() & by_invoice_status, F.col("invoice_status")
        ).asc_nulls_last(),
        "doc_id",
    ]
    top_documents = get_top_records_per_group(
        classified, "kind", order_by, panels.TOP_N
    )
    header_columns = ("doc_id", "doc_name", "partner_name", "user_id", "amount_untaxed")
    return panels.select_document_columns(
        dataset, top_documents, "kind", "rank_no", *header_columns
    )


def aggregate_product_sales(dataset: ErpDataset) -> DataFrame:
    """Aggregate the period's units, lines and revenue by product and category, keeping null keys."""
    measures = {
        "units": total("quantity"),
        "line_count": F.count("*"),
        "revenue": total("amount"),
    }
    lines = dataset.period_lines("sale").filter(is_confirmed())
    return aggregate_by_dimensions(
        lines, dimension_columns(PRODUCT_DIMENSIONS), measures, PRODUCT_DIMENSIONS
    )


def product_sales(dataset: ErpDataset, sales_totals: DataFrame) -> DataFrame:
    """Return the top ten products and categories by revenue, and the top ten products by units."""
    scores = F.create_map(F.lit("revenue"), "revenue", F.lit("units"), "units")
    candidates = (
        sales_totals.select("*", F.explode(scores).alias("measure", "score"))
        .withColumn("ranking", F.concat_ws("_", "dimension", "measure"))
        .filter(F.col("ranking") != "category_units")
    )
    top_groups = get_top_groups(candidates, "score", panels.TOP_N, within="ranking")
    labeled = panels.with_labels(dataset, top_groups, PRODUCT_DIMENSIONS)
    measures = ("units", "line_count", "revenue")
    return panels.shown(labeled, "ranking", "rank_no", "group_id", "label", *measures)


def get_best_sellers(dataset: ErpDataset, sales_totals: DataFrame) -> DataFrame:
    """Return the product and the category with the highest revenue."""
    best_sellers = get_top_groups(sales_totals, "revenue", 1)
    labeled = panels.with_labels(dataset, best_sellers, PRODUCT_DIMENSIONS)
    return panels.shown(labeled, "dimension", "group_id", "label", "units", "revenue")


def build_product_chart(dataset: ErpDataset, sales_totals: DataFrame) -> DataFrame:
    """Return units and revenue for every product sold."""
    products = sales_totals.filter(F.col("dimension") == "product")
    labeled = products.join(dataset.labels(["product"]), "group_id", "left")
    chart = panels.shown(labeled, "group_id", "label", "units", "revenue")
    return chart.withColumnRenamed("group_id", "product_id")


def compute_masked_customer_revenue(dataset: ErpDataset, rng: KeyedRandom) -> DataFrame:
    """Aggregate all-time confirmed revenue per patient and add the patient's masked identifier.

    Sales to partners with no matching patient form one group, so the total reconciles with the ERP.
    """
    patient_lookup = (
        dataset.table("patient_identifier")
        .groupBy(F.col("identifier").alias("partner_ref"))
        .agg(F.min("patient_id").alias("patient_id"))
    )
    partners = dataset.table("res_partner").select("partner_id", "partner_ref")
    patients = lookup_join(
        partners, patient_lookup, "partner_ref", "partner_id", "inner"
    )
    lines = dataset.lines("sale").filter(is_confirmed())
    orders = lines.groupBy("partner_id", "doc_id").agg(total("amount").alias("amount"))
    measures = {
        "partners": F.count_distinct("partner_id"),
        "orders": F.count_distinct("doc_id"),
        "revenue": total("amount"),
    }
    revenue = (
        lookup_join(
            orders, patients.drop("partner_ref"), "partner_id", "doc_id", hot_in=lines
        )
        .groupBy("patient_id")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    master_data = dataset.table("master_data")
    revenue = with_new_identifier(revenue, "masked_ref", "patient_id", master_data, rng)
    return panels.shown(revenue, "patient_id", "masked_ref", *measures)
