"""Provision login accounts, roles and privileges for a fresh database in a single run."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardveil import catalog
from wardveil.errors import require_settings
from wardveil.functions.conditions import is_one_of
from wardveil.operators.joins import flag_matching
from wardveil.plans.loading import links, staff
from wardveil.plans.masking.accounts import Credentials
from wardveil.sources.scratch import Scratch
from wardveil.sources.store import Store


def _build_initial_grants(
    accounts: DataFrame, master_data: DataFrame, role_names: Collection[str]
) -> DataFrame:
    """Return one row per account and requested role, ignoring roles that do not exist."""
    matched_roles = catalog.entries(master_data, "role").filter(
        is_one_of("entry_name", role_names, True)
    )
    role_ids = matched_roles.groupBy(F.lower("entry_name")).agg(
        F.min("row_id").alias("role_id")
    )
    account_roles = accounts.select(
        "account_id", role_ids.agg(F.collect_list("role_id")).scalar().alias("ids")
    )
    return account_roles.select("account_id", F.explode("ids").alias("role_id"))


def build_access_report(store: Store) -> DataFrame:
    """Return clinical accounts with role and privilege counts, flagging those created by an upload."""
    grant_counts = (
        store.read("user_role")
        .join(store.read("role_privilege"), "role_id", "left")
        .groupBy("account_id")
        .agg(
            F.count_distinct("role_id").alias("role_count"),
            F.count_distinct("privilege_id").alias("privilege_count"),
        )
    )
    users = catalog.filter_accounts(store.read("user_account"), "clinical_user")
    uploaded_ids = store.read(staff.JOURNAL.accepted_table).select("account_id")
    return (
        flag_matching(users, "account_id", uploaded_ids, "is_new", "account_id")
        .select("account_id", "login_name", "is_new", "password_hash", "salt")
        .join(grant_counts, "account_id", "left")
        .fillna(0, ["role_count", "privilege_count"])
    )


def provision_staff(
    store: Store,
    staff_uploads: DataFrame,
    link_uploads: DataFrame,
    initial_roles: Collection[str],
    credentials: Credentials,
    today: date,
) -> DataFrame:
    """Load the uploaded staff and links, and return the report from ``build_access_report``.

    New accounts get ``credentials`` and ``initial_roles``, and links may reference them. Existing
    accounts keep their credentials. Accounts, grants and quarantine tables are committed together.
    """
    require_settings(credentials=credentials)
    require_settings(password_hash=credentials.password_hash, salt=credentials.salt)
    with Scratch(store.spark) as scratch, store.draft() as draft:
        accounts = staff.add_staff(draft, staff_uploads, today, credentials, scratch)
        grants = scratch.keep(
            _build_initial_grants(accounts, store.read("master_data"), initial_roles)
        )
        links.add_links(draft, link_uploads, scratch, {"user_role": grants})
    return build_access_report(store)
