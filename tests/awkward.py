"""Generate a small random export of synthetic edge cases, with low cardinality to force collisions."""

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tests.skewed import NON_NULL_COLUMNS
from tests.support import write_export
from wardveil import catalog

_EDGE_CASE_STRINGS = [
    "",
    " ",
    "Ana",
    " ana ",
    "ANA",
    "Ána\t",
    'a,"b',
    "a\r\nb",
    "\\N",
    "😀" * 25,
    "A  B",
]
_IDENTIFIERS = ["", "A1", "a1 ", "B2", "c3", "0000000", "Z 9", "N1"]
_UUIDS = ["u1", "U1", "u2", "u3", " u3", "u4", "u5", "", "A1"]
_TIMESTAMPS = """
    0100-01-01 2021-12-31T23:59:59.999999 2022-03-20 2022-06-17T23:59:59.999999 2022-06-18
    2022-08-01 2022-08-17 2022-09-11T00:30 2022-09-15 2022-09-15T23:59:59.999999 2022-09-16
    9999-12-31
""".split()
_TABLES = ["res_partner", "mail_message", "erp_line", "user_account", "other"]

_VALUES_BY_TYPE = {
    LongType: [-7, 0, 1, 2, 3, 4, 5, 6, 2**40],
    IntegerType: [0, 0, 1, 1, 2],
    BooleanType: [True, True, False],
    DoubleType: [-1.0, 0.0, 0.5, 5.0, 40.0, 1e300],
    DecimalType: [
        Decimal(text) for text in "0 0.01 -0.01 2.50 2.50 -7 999999999999.99".split()
    ],
    DateType: [date.fromisoformat(timestamp[:10]) for timestamp in _TIMESTAMPS],
    TimestampNTZType: [datetime.fromisoformat(timestamp) for timestamp in _TIMESTAMPS],
    BinaryType: [b"", b"\x00\xff"],
    StringType: _EDGE_CASE_STRINGS,
}

_VALUES_BY_COLUMN = {
    **dict.fromkeys(["identifier", "partner_ref", "identity_data"], _IDENTIFIERS),
    **dict.fromkeys(["uuid", "concept_uuid"], _UUIDS),
    "account_kind": "clinical_user erp_user lab_login lab_staff guest".split(),
    "login_name": [
        "admin",
        "ADMIN",
        "admin ",
        "superman",
        "ana",
        "Ana",
        "",
        "user-3",
        "user-5",
    ],
    "db_name": "clinical lab erp erp other".split(),
    "category": [
        "patient",
        "Patient",
        "ENCOUNTER",
        "product",
        "sale_order",
        "patient ",
    ],
    "payload": [
        '{"customerId" :\n"A1\\"", "x": "b2"}',
        '{"customerId": "A1',
        "A1é",
        "",
    ],
    "value_text": ["see a1,A1 and B2.", "A11", "", "Z 9"],
    "value_numeric": [float("nan"), float("inf"), -1.0, 0.5, 5.0],
    "type_name": [
        "primaryContact",
        "PRIMARYRELATIVE",
        "givenNameLocal",
        "primaryContact ",
    ],
    "identity_type": ["ST", "st", "PRIMARYRELATIVE"],
    "level_name": ["level1", "LEVEL1", "level2", "level3"],
    "gender": ["F", "M", "f", ""],
    "fact": "sale purchase invoice ledger quant valuation".split(),
    "doc_type": "sale purchase invoice transfer".split(),
    "doc_state": [
        *"draft sent sale done cancel posted purchase assigned".split(),
        "to approve",
    ],
    "move_type": ["out_invoice", "out_refund", "in_invoice"],
    "payment_state": ["not_paid", "partial"],
    "picking_type": ["incoming", "outgoing"],
}

# Candidate (names, values) for the rows of each configuration entity.
_ENTITIES = {
    **dict.fromkeys(
        """bed company concept external_reference location location_tag mail_alias privilege
        result_limit role team""".split(),
        (_EDGE_CASE_STRINGS, _EDGE_CASE_STRINGS),
    ),
    "category": (["Medicines", "medicines"], _EDGE_CASE_STRINGS),
    "concept_attribute": (["saleable", "Saleable"], ["true", "false"]),
    "country": (["Velmora", "Okrevia", "Velmora "], _EDGE_CASE_STRINGS),
    "foreign_key": (_TABLES, _TABLES),
    "global_property": (
        ["a.PASSWORD", "a_password", ".username", "a.username "],
        _EDGE_CASE_STRINGS,
    ),
    "id_prefix": (["", "P1"], _EDGE_CASE_STRINGS),
    "ledger_account": (
        _EDGE_CASE_STRINGS,
        ["asset_receivable", "income", "expense_direct_cost"],
    ),
    "marker": (
        ["atomfeed/patient/recent", "FEED/patient/recent", "feed/encounter"],
        _EDGE_CASE_STRINGS,
    ),
    "product": (_EDGE_CASE_STRINGS, ["product", "service"]),
    "stock_location": (_EDGE_CASE_STRINGS, ["internal", "Internal"]),
}

_NUMBERS = ["", "", "", "0", "-0", "5", "05.0", " 0.5 ", "40", "40", "1e1"]
_NAMES = ["", "Ana", " ANA ", 'a,"b', "u1", "A  B"]
_CSV_FIELD_VALUES = {
    "patient": [
        [*_IDENTIFIERS, "N2", "n2", "N3"],
        *[_NAMES] * 4,
        ["1", "007", "1000", ""],
        _NAMES,
    ],
    "encounter": [
        [*_IDENTIFIERS, "N2"],
        ["2022-09-11 00:30:00", "2021-02-29 10:00:00"],
        _NAMES,
        _NAMES,
    ],
    "range": [_UUIDS, ["", "female", "é"], *[_NUMBERS] * 6],
    "concept": [_UUIDS, _NAMES],
    "staff": [["ana", "new", "NEW", "", "other"], _NAMES, _NAMES, _NAMES],
    "link": [["user_role", "location_tag", "role_privilege", "Role"], _NAMES, _NAMES],
    "unknown": [_NAMES],
}


def _value(field: StructField, rng: random.Random, nullable: bool = True) -> object:
    data_type = field.dataType
    if nullable and rng.random() < 0.12:
        return None
    if isinstance(data_type, ArrayType):
        element = StructField(field.name, data_type.elementType)
        return [_value(element, rng) for _ in range(rng.randrange(4))]
    if isinstance(data_type, StructType):
        return {subfield.name: _value(subfield, rng) for subfield in data_type}
    return rng.choice(
        _VALUES_BY_COLUMN.get(field.name) or _VALUES_BY_TYPE[type(data_type)]
    )


def _random_rows(table: str, n_rows: int, rng: random.Random) -> list[dict]:
    schema = StructType.fromDDL(catalog.SCHEMAS[table])
    non_null_columns = NON_NULL_COLUMNS[table].split()
    return [
        {
            field.name: _value(field, rng, field.name not in non_null_columns)
            for field in schema
        }
        | {catalog.ROW_IDS[table]: row_id}
        for row_id in rng.sample([-7, 2**40, *range(n_rows)], n_rows)
    ]


def _random_csv_line(file_kind: str, rng: random.Random) -> str:
    fields = [rng.choice(choices) for choices in _CSV_FIELD_VALUES[file_kind]]
    quoted = ['"' + text.replace('"', '""') + '"' for text in fields]
    line = ",".join(
        rng.choices(variants, (1, 3))[0] for variants in zip(fields, quoted)
    )
    return rng.choices([line, line[:-3], line + ",,", " "], (12, 1, 1, 1))[0]


def write_edge_case_export(output_dir: Path, seed: int) -> str:
    rng = random.Random(seed)
    row_counts = {
        "person": 12,
        "patient_identifier": 25,
        "erp_document": 200,
        "erp_line": 1500,
    }
    tables = {
        name: _random_rows(name, row_counts.get(name, 40), rng)
        for name in catalog.ALL_TABLES
    }
    for person in tables["person"]:
        person["uuid"] = f"u{person['person_id']}"
    tables["event_records"] += rng.choices(tables["event_records"], k=20)
    tables["master_data"] = [
        row
        | {"entity": entity}
        | {"entry_name": rng.choice([*names, None]), "entry_value": rng.choice(values)}
        for entity, (names, values) in _ENTITIES.items()
        for row in _random_rows("master_data", 12, rng)
    ]
    tables["upload_line"] = [
        {
            "file_name": f"{site} {file_kind}.csv",
            "line_no": line_no,
            "file_kind": file_kind,
        }
        | {"line_text": _random_csv_line(file_kind, rng)}
        for file_kind in _CSV_FIELD_VALUES
        for site in ("é", "Z")
        for line_no in range(1, 30)
    ]
    channel_columns = ("team_id", "source_id", "medium_id")
    tables["erp_sale_header"] = [
        {"doc_id": doc_id}
        | {name: rng.choice([1, 2, 3, 4, 10, 11, None]) for name in channel_columns}
        for doc_id in range(20, 220)
    ]
    return write_export(output_dir, **tables)
