"""ERP table access for reports, scoped to a reporting period and the user's filters."""

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardveil import catalog
from wardveil.functions.conditions import all_of
from wardveil.functions.dates import Period
from wardveil.operators import union_all
from wardveil.operators.filters import JoinStep, filter_by_relation, filter_period

# Maps each dimension that reports group and filter by to its ``erp_line`` column.
DIMENSIONS = {
    "buyer": "user_id",
    "category": "categ_id",
    "country": "country_id",
    "customer": "partner_id",
    "location": "location_id",
    "lot": "lot_id",
    "medium": "medium_id",
    "product": "product_id",
    "salesperson": "user_id",
    "source": "source_id",
    "team": "team_id",
    "vendor": "partner_id",
}

QUOTATION_STATES = ("draft", "sent")

# Additional sale header fields and transfer lines. Not every export has these tables.
SALE_HEADER = "erp_sale_header"
SALE_HEADER_DIMENSIONS = ("team", "source", "medium")
TRANSFER_LINE = "erp_transfer_line"

Filters = Mapping[str, Collection[int]]


def is_confirmed() -> Column:
    """Return a predicate for orders that are past the quotation stage and not cancelled."""
    return ~F.col("doc_state").isin(*QUOTATION_STATES, "cancel")


def filter_facts(lines_df: DataFrame, fact: str) -> DataFrame:
    """Filter a batch or streaming DataFrame to the lines of one fact type."""
    return lines_df.filter(F.col("fact") == fact)


def confirmed_sales(lines_df: DataFrame) -> DataFrame:
    """Filter a batch or streaming DataFrame to confirmed sale lines, which count as revenue."""
    return filter_facts(lines_df, "sale").filter(is_confirmed())


def dimension_columns(dimensions: Iterable[str]) -> dict[str, str]:
    """Map the given dimensions to their column names."""
    return {name: DIMENSIONS[name] for name in dimensions}


@dataclass(frozen=True)
class ErpDataset:
    """ERP tables with a reporting period and dimension filters.

    ``table`` loads a table by name, and ``names`` lists the available tables. ``filters`` maps
    dimensions to selected IDs. A row must match one ID in every filter; empty filters are ignored.
    """

    table: Callable[[str], DataFrame]
    period: Period
    filters: Filters = field(default_factory=dict)
    names: Collection[str] = catalog.ALL_TABLES

    def chosen(self, only: Collection[str] = DIMENSIONS) -> list[tuple[str, list[int]]]:
        """Return the active filters on the dimensions in ``only`` as (dimension, IDs) pairs."""
        return [
            (name, list(ids))
            for name, ids in self.filters.items()
            if ids and name in only
        ]

    def lines(self, fact: str, only: Collection[str] = DIMENSIONS) -> DataFrame:
        """Return one fact's filtered lines for all dates. ``only`` limits which filters apply."""
        predicates = (
            F.col(DIMENSIONS[name]).isin(ids) for name, ids in self.chosen(only)
        )
        return filter_facts(self.table("erp_line"), fact).filter(all_of(predicates))

    def lines_by_relation(self, fact: str) -> DataFrame:
        """Like ``lines``, but filter on the partner's current country and the product's category."""
        related_dimensions = ("country", "category")
        lines_df = self.lines(fact, only=DIMENSIONS.keys() - set(related_dimensions))
        for name, ids in self.chosen(related_dimensions):
            (*_, last_join), column = self.path_to(name)
            lines_df = filter_by_relation(
                lines_df, "line_id", [last_join], F.col(column).isin(ids)
            )
        return lines_df

    def period_lines(self, fact: str) -> DataFrame:
        """Return one fact's filtered lines within the reporting period."""
        return filter_period(self.lines(fact), "line_date", self.period)

    def entries(self, entity: str) -> DataFrame:
        return catalog.entries(self.table("master_data"), entity)

    def _lines_of(self, doc_type: str | None) -> DataFrame:
        if doc_type == "transfer":
            return self.table(TRANSFER_LINE)
        return (
            filter_facts(self.table("erp_line"), doc_type)
            if doc_type
            else self.table("erp_line")
        )

    def path_to(
        self, dimension: str, doc_type: str | None = None
    ) -> tuple[list[JoinStep], str]:
        """Return the join path from a document to a dimension, and the dimension's column name."""
        column = DIMENSIONS[dimension]
        if column in ("partner_id", "user_id"):
            return [], column
        if dimension == "country":
            partner_join = JoinStep(
                "partner_id", self.table("res_partner"), "partner_id", "partner_id"
            )
            return [partner_join], column
        if (
            doc_type == "sale"
            and dimension in SALE_HEADER_DIMENSIONS
            and SALE_HEADER in self.names
        ):
            return [
                JoinStep("doc_id", self.table(SALE_HEADER), "doc_id", "doc_id")
            ], column
        lines_join = JoinStep("doc_id", self._lines_of(doc_type), "doc_id", "line_id")
        if dimension == "category":
            return [
                lines_join,
                JoinStep("product_id", self.entries("product"), "row_id", "row_id"),
            ], "ref_id"
        return [lines_join], column

    def documents(
        self, doc_type: str | None, condition: Column, date_column: str = "doc_date"
    ) -> DataFrame:
        """Return the period's filtered headers matching ``condition`` and ``doc_type``, if given.

        A filter on a line-level dimension, such as product, requires at least one matching line.
        """
        if doc_type:
            condition &= F.col("doc_type") == doc_type
        headers_df = filter_period(
            self.table("erp_document").filter(condition), date_column, self.period
        )
        for name, ids in self.chosen():
            join_path, column = self.path_to(name, doc_type)
            headers_df = filter_by_relation(
                headers_df, "doc_id", join_path, F.col(column).isin(ids)
            )
        return headers_df

    def labels(self, dimensions: Iterable[str]) -> DataFrame:
        """Return a ``label`` lookup table keyed by ``dimension`` and ``group_id``."""

        def select_labels(dimension: str) -> DataFrame:
            column = DIMENSIONS[dimension]
            if column == "partner_id":
                labels_df = self.table("res_partner").select(
                    "partner_id", "partner_name"
                )
            elif column == "user_id":
                labels_df = self.table("user_account").select(
                    "account_id", "login_name"
                )
            else:
                labels_df = self.entries(dimension).select("row_id", "entry_name")
            return labels_df.toDF("group_id", "label").withColumn(
                "dimension", F.lit(dimension)
            )

        return union_all(map(select_labels, dimensions))
