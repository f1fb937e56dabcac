"""Build a stress-test copy of an export with hot keys, 64-bit IDs, extra nulls and shuffled rows."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardveil import catalog

NON_NULL_COLUMNS = {
    "person": "person_id uuid birthdate_estimated date_created is_patient is_provider voided",
    "person_name": "person_name_id person_id preferred voided",
    "patient_identifier": """patient_identifier_id patient_id identifier identifier_type creator
        date_created preferred voided""",
    "encounter": "encounter_id patient_id encounter_type encounter_datetime date_created",
    "lab_person": "lab_person_id is_provider",
    "res_partner": "partner_id partner_name",
    "user_account": "account_id account_kind",
    "event_records": "event_id db_name category event_time payload",
    "upload_line": "file_name line_no file_kind line_text",
    "erp_document": "doc_id doc_type doc_state doc_date",
    "erp_line": "line_id fact",
    "erp_sale_header": "doc_id",
    "master_data": "entity row_id db_name",
}

# In each of these columns, a single hot key is assigned to a third of the rows.
SKEWED_COLUMNS = {
    "person_name": "person_id given_name",
    "patient_identifier": "patient_id identifier",
    "encounter": "patient_id",
    "lab_person": "uuid",
    "res_partner": "partner_ref",
    "user_account": "login_name partner_id",
    "erp_document": "partner_id amount_untaxed",
    "erp_line": "doc_id partner_id product_id",
}

_WIDE_IDS = {
    "person_id",
    "patient_id",
    "partner_id",
    "doc_id",
    "encounter_id",
    "lab_person_id",
}
_NULL_FRACTION = 0.03


def _inject_skew_and_nulls(
    table_name: str, rows: list[dict], rng: random.Random
) -> None:
    for column in SKEWED_COLUMNS.get(table_name, "").split():
        ((hot_key, _),) = Counter(
            row[column] for row in rows if row[column]
        ).most_common(2)[1:]
        for row in rng.sample(rows, len(rows) // 3):
            row[column] = hot_key
    if table_name == "upload_line":
        hot_lines = {row["file_kind"]: row["line_text"] for row in rows}
        for row in rng.sample(rows, len(rows) // 3):
            row["line_text"] = hot_lines[row["file_kind"]]
    if table_name == "event_records":
        hot_event = next(
            row for row in rows if row["category"] == "invoice" and row["payload"]
        )
        rows += [hot_event] * (len(rows) // 2)
    non_null_columns = NON_NULL_COLUMNS[table_name].split()
    for row in rows:
        for column, value in row.items():
            if column not in non_null_columns and rng.random() < _NULL_FRACTION:
                row[column] = None
            elif column in _WIDE_IDS and value is not None and value > 2:
                row[column] = value + 5 * 2**40
    rng.shuffle(rows)


def write_skewed_export(source: str, folder: Path) -> str:
    rng = random.Random(7)
    for name in catalog.SCHEMAS:
        source_table = pq.read_table(f"{source}/{name}.parquet")
        rows = source_table.to_pylist()
        _inject_skew_and_nulls(name, rows, rng)
        skewed_table = pa.Table.from_pylist(rows, source_table.schema)
        rows_per_file = len(rows) // 3 + 1
        (folder / f"{name}.parquet").mkdir()
        for start in range(0, len(rows), rows_per_file):
            part_path = folder / f"{name}.parquet" / f"part-{start}.parquet"
            pq.write_table(skewed_table.slice(start, rows_per_file), part_path)
    return str(folder)
