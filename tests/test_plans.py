"""Tests for physical plan properties that matter on large tables."""

import re

import pytest

from tests.support import NO_BROADCAST, get_executed_plan, settings
from wardveil.plans import discover_queries
from wardveil.plans.audits.privacy import SENSITIVE_COLUMNS, count_unmasked_values
from wardveil.plans.purging.erase import erase_voided_patients
from wardveil.plans.purging.purge import purge_patient_data
from wardveil.sources.store import read_tables

QUERIES = discover_queries()

# Maps each report to the large table it reads and the predicate that must be pushed down.
REPORTS = {
    "approx_lead_time_percentiles": ("erp_line", "EqualTo(fact,purchase)"),
    "approx_sales_reach": ("erp_line", "EqualTo(fact,sale)"),
    "days_sales_outstanding": ("erp_line", "EqualTo(fact,ledger)"),
    "invoice_monthly": ("erp_line", "EqualTo(fact,invoice)"),
    "invoice_shares": ("erp_line", "GreaterThanOrEqual(line_date"),
    "late_receipts": ("erp_document", "GreaterThanOrEqual(scheduled_date"),
    "product_sales": ("erp_line", "GreaterThanOrEqual(line_date"),
    "purchase_leaders": ("erp_line", "GreaterThanOrEqual(line_date"),
    "purchase_top_documents": ("erp_document", "EqualTo(doc_type,purchase)"),
    "sales_leaders": ("erp_line", "GreaterThanOrEqual(line_date"),
    "sales_top_documents": ("erp_document", "EqualTo(doc_type,sale)"),
    "stock_on_hand": ("erp_line", "EqualTo(fact,quant)"),
    "top_invoices": ("erp_document", "EqualTo(doc_type,invoice)"),
}

UNTRUNCATED_METADATA = {"spark.sql.maxMetadataStringLength": "10000"}


@pytest.mark.parametrize("name", REPORTS)
def test_report_pushes_down_filter_and_ranks_before_shuffle(spark, medium, name):
    table_name, pushed_filter = REPORTS[name]
    with settings(spark, NO_BROADCAST | UNTRUNCATED_METADATA):
        plan = get_executed_plan(QUERIES[name](spark, medium))
    scans = re.findall(rf"FileScan .*{table_name}\.parquet.*", plan)
    # The *_leaders reports scan the table again to count orders for the top-ranked groups only.
    assert len(scans) == 1 + name.endswith("_leaders") and all(
        pushed_filter in scan for scan in scans
    )
    assert not re.search("Cartesian|NestedLoop|Python", plan)
    if "row_number" in plan:
        assert re.search("WindowGroupLimit .* Partial|TakeOrdered", plan)


def test_value_hashes_are_not_broadcast_despite_small_size_estimate(spark, small):
    tables = read_tables(spark, small, SENSITIVE_COLUMNS)
    plan = get_executed_plan(count_unmasked_values(tables, tables))
    assert "Broadcast" not in plan and plan.count("SortMergeJoin") == len(
        SENSITIVE_COLUMNS
    )


def test_preview_purge_does_not_shuffle_truncated_or_filtered_tables(spark, small):
    with settings(spark, UNTRUNCATED_METADATA):
        plan = get_executed_plan(QUERIES["preview_purge"](spark, small))
    assert not re.search(
        r"hashpartitioning\((encounter|doc|line|patient_identifier)_id", plan
    )
