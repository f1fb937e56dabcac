"""Load role grants, privilege grants and location tags from files that use names instead of IDs."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardveil import catalog
from wardveil.functions.conditions import any_of, first_label, first_match
from wardveil.operators import union_all
from wardveil.operators.joins import flag_first, lookup_join
from wardveil.operators.masks import set_where
from wardveil.plans.loading.journal import Journal
from wardveil.plans.loading.uploads import POSITION_COLUMNS, parse_lines
from wardveil.sources.scratch import Scratch
from wardveil.sources.store import Draft, Store


class Bridge(NamedTuple):
    """The two entity types linked by a bridge table."""

    left: str
    right: str

    @property
    def columns(self) -> tuple[str, str]:
        return f"{self.left}_id", f"{self.right}_id"


# Each kind of link is stored in a bridge table of the same name.
BRIDGES = {
    "user_role": Bridge("account", "role"),
    "location_tag": Bridge("location", "location_tag"),
    "role_privilege": Bridge("role", "privilege"),
}

_LINK_KEY = ("link_kind", "left_id", "right_id")

JOURNAL = Journal("link", _LINK_KEY, accepted=("linked", "duplicate"))


def _ids_by_name(user_account: DataFrame, master_data: DataFrame) -> DataFrame:
    """Return the lowest ID for each entity and lowercase name. Locations are also keyed by UUID."""
    users = catalog.filter_accounts(user_account, "clinical_user")
    name_sources = (
        users.select(F.lit("account"), "login_name", "account_id"),
        master_data.select("entity", "entry_name", "row_id"),
        catalog.entries(master_data, "location").select("entity", "uuid", "row_id"),
    )
    all_names = union_all(df.toDF("entity", "name", "id") for df in name_sources)
    return all_names.groupBy("entity", F.lower("name").alias("name")).agg(
        F.min("id").alias("id")
    )


def link_by_natural_key(
    lines: DataFrame, user_account: DataFrame, master_data: DataFrame
) -> DataFrame:
    """Parse link lines and add ``left_id`` and ``right_id``, which are null for unknown names."""
    parsed = parse_lines(lines, "link")
    id_lookup = _ids_by_name(user_account, master_data)
    resolved = parsed
    for side in Bridge._fields:
        entity_by_kind = {
            kind: getattr(bridge, side) for kind, bridge in BRIDGES.items()
        }
        entity = first_match(
            [(F.col("link_kind") == kind, e) for kind, e in entity_by_kind.items()]
        )
        join_keys = {"entity": entity, "name": F.lower(f"{side}_name")}
        lookup = id_lookup.filter(F.col("entity").isin(*entity_by_kind.values()))
        joined = lookup_join(
            resolved.withColumns(join_keys),
            lookup,
            list(join_keys),
            POSITION_COLUMNS,
            hot_in=parsed.withColumns(join_keys),
        )
        resolved = joined.withColumnRenamed("id", f"{side}_id").drop(*join_keys)
    return resolved


def validate_links(
    resolved: DataFrame, bridges: Iterable[tuple[str, DataFrame]]
) -> DataFrame:
    """Add a ``status`` to each line. Pairs already in a bridge table are marked as duplicates."""
    error_conditions = {
        "malformed": F.col("malformed") | ~F.col("link_kind").isin(*BRIDGES),
        "unknown_left": F.col("left_id").isNull(),
        "unknown_right": F.col("right_id").isNull(),
    }
    bridge_keys = [
        df.select(F.lit(kind), *BRIDGES[kind].columns).toDF(*_LINK_KEY)
        for kind, df in bridges
    ]
    existing_keys = union_all(bridge_keys) if bridge_keys else None
    lines = flag_first(
        resolved,
        _LINK_KEY,
        POSITION_COLUMNS,
        "is_new",
        ~any_of(error_conditions.values()),
        existing_keys,
    )
    status = first_label({**error_conditions, "duplicate": ~F.col("is_new")}, "linked")
    return lines.withColumn("status", status)


def set_prefix_lengths(master_data: DataFrame, lengths: Mapping[str, int]) -> DataFrame:
    """Set the maximum length of generated identifiers for each given prefix."""
    for prefix, length in lengths.items():
        is_prefix = (F.col("entity") == "id_prefix") & (F.col("entry_name") == prefix)
        master_data = set_where(master_data, {"entry_value": str(length)}, is_prefix)
    return master_data


def add_links(
    draft: Draft,
    uploads: DataFrame,
    scratch: Scratch,
    extra_links: Mapping[str, DataFrame] | None = None,
) -> None:
    """Add the uploaded links to a draft, plus any new pairs in ``extra_links``, keyed by link kind."""
    load, extra_links = JOURNAL.begin(draft, uploads, scratch), extra_links or {}
    resolved = link_by_natural_key(
        load.pending, *map(draft.read, ("user_account", "master_data"))
    )
    existing = draft.store.tables(kind for kind in BRIDGES if kind in draft.store)
    validated = scratch.keep(
        validate_links(
            scratch.keep(resolved), [*existing.items(), *extra_links.items()]
        )
    )
    new_links = validated.filter(F.col("status") == "linked").select(*_LINK_KEY)
    pairs = {
        kind: new_links.filter(F.col("link_kind") == kind)
        .drop("link_kind")
        .toDF(*bridge.columns)
        for kind, bridge in BRIDGES.items()
    }
    load.write(
        validated,
        pairs
        | {kind: pairs[kind].unionByName(extra_links[kind]) for kind in extra_links},
    )


def link_setup_rows(
    store: Store, uploads: DataFrame, prefix_lengths: Mapping[str, int] | None = None
) -> DataFrame:
    """Append the uploaded links to the bridge tables, and return the outcome of each line."""
    with Scratch(store.spark) as scratch, store.draft() as draft:
        add_links(draft, uploads, scratch)
        if prefix_lengths:
            master_data = set_prefix_lengths(store.read("master_data"), prefix_lengths)
            draft.write({"master_data": master_data})
    return JOURNAL.load_outcomes(store)
