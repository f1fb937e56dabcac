"""Reports on current inventory. These are not filtered by reporting period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardveil import catalog
from wardveil.functions.measures import total
from wardveil.operators.joins import keep_matching
from wardveil.operators.ranking import aggregate_by_dimensions, get_top_groups
from wardveil.plans.reports import panels
from wardveil.plans.reports.books import ErpDataset, dimension_columns

STOCK_DIMENSIONS = ("location", "product", "lot")

TOP_LOTS = 9


def _get_entities_by_kind(
    master_data: DataFrame, entity: str, kind: str, id_column: str
) -> DataFrame:
    entries = catalog.entries(master_data, entity).filter(F.col("entry_value") == kind)
    return entries.select(
        F.col("row_id").alias(id_column), F.col("entry_name").alias("label")
    )


def get_storable_products(master_data: DataFrame) -> DataFrame:
    """Return the ``product_id`` and ``label`` of products with a stock value (not services)."""
    return _get_entities_by_kind(master_data, "product", "product", "product_id")


def get_internal_locations(master_data: DataFrame) -> DataFrame:
    """Return the ``location_id`` and ``label`` of the hospital's internal stock locations."""
    return _get_entities_by_kind(
        master_data, "stock_location", "internal", "location_id"
    )


def inventory_value(dataset: ErpDataset) -> DataFrame:
    """Return one row with the ``total`` value of storable products.

    Only the product filter applies, since valuations have no location or lot.
    """
    products = get_storable_products(dataset.table("master_data")).select("product_id")
    valuations = dataset.lines("valuation", only=["product"])
    storable_valuations = keep_matching(valuations, "product_id", products, "line_id")
    return panels.shown(storable_valuations.agg(total("amount").alias("total")))


def aggregate_stock_by_location(dataset: ErpDataset) -> DataFrame:
    """Return the ``total`` quantity for each internal location with at least one stock record."""
    totals = (
        dataset.lines("quant")
        .groupBy("location_id")
        .agg(total("quantity").alias("total"))
    )
    locations = get_internal_locations(dataset.table("master_data"))
    return panels.shown(
        totals.join(locations, "location_id"), "location_id", "label", "total"
    )


def stock_on_hand(dataset: ErpDataset) -> DataFrame:
    """Return the top locations, products and lots by on-hand quantity in internal locations."""
    locations = get_internal_locations(dataset.table("master_data")).select(
        "location_id"
    )
    internal_stock = keep_matching(
        dataset.lines("quant"), "location_id", locations, "line_id"
    )
    measures = {name: total(name) for name in ("quantity", "reserved_quantity")}
    groups = aggregate_by_dimensions(
        internal_stock, dimension_columns(STOCK_DIMENSIONS), measures, ["product"]
    )
    top_groups = get_top_groups(groups, "quantity", panels.TOP_N)
    return panels.shown(
        top_groups.filter(
            (F.col("dimension") != "lot") | (F.col("rank_no") <= TOP_LOTS)
        )
    )
