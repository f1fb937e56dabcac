"""Track the outcome of each uploaded line so that loads are idempotent."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardveil.operators.joins import drop_matching, flag_matching
from wardveil.operators.numbering import number_within_groups
from wardveil.plans.loading.uploads import POSITION_COLUMNS, data_lines
from wardveil.sources.scratch import Scratch
from wardveil.sources.store import Draft, Store

INSERTED = "inserted"

# Key lines by content so that they still match when preceding lines are added or removed.
_CONTENT_KEY = ("file_name", "text_hash")
_LINE_KEY = [*_CONTENT_KEY, "occurrence"]


@dataclass(frozen=True)
class Journal:
    """The accepted and quarantine tables for one file kind, committed with the loaded records.

    ``<kind>_accepted`` stores lines whose status is in ``accepted``, with their ``values`` columns.
    Later runs skip these lines. ``<kind>_quarantine`` stores rejected lines with their raw text and
    status. They are revalidated whenever their file is re-uploaded, so a line leaves quarantine once
    it, or the data it depends on, has been corrected. The ``keys`` columns are stored for all lines.
    Set ``prefix`` to use separate tables for loads that read the same file kind.
    """

    kind: str
    values: tuple[str, ...]
    keys: tuple[str, ...] = ()
    accepted: tuple[str, ...] = (INSERTED,)
    prefix: str | None = None

    @property
    def accepted_table(self) -> str:
        return f"{self.prefix or self.kind}_accepted"

    @property
    def quarantine_table(self) -> str:
        return f"{self.prefix or self.kind}_quarantine"

    def begin(self, draft: Draft, uploads: DataFrame, scratch: Scratch) -> "Load":
        """Start a load, skipping lines already accepted from files with the same names.

        ``uploads`` must contain complete files. A previously accepted line has its ``line_no``
        updated if it has moved, or set to null if it has been removed.
        """
        lines = data_lines(uploads, self.kind).withColumn(
            "text_hash", F.xxhash64("line_text")
        )
        if self.accepted_table not in draft.store:
            return Load(self, draft, lines)
        file_names = uploads.filter(F.col("file_kind") == self.kind).select("file_name")
        file_names = scratch.keep(file_names.distinct())
        quarantine = draft.store.read(self.quarantine_table)
        existing = draft.store.read(self.accepted_table)
        accepted = flag_matching(
            existing, "file_name", file_names, "is_uploaded", "text_hash"
        )
        lines, previous_lines = (
            number_within_groups(
                df, "occurrence", _CONTENT_KEY, [F.asc_nulls_last("line_no")], scratch
            )
            for df in (lines, accepted.filter("is_uploaded"))
        )
        current_positions = lines.select(*_LINE_KEY, F.col("line_no").alias("now"))
        joined = previous_lines.join(current_positions, _LINE_KEY, "left")
        renumbered = None
        if not joined.filter("line_no is distinct from now").isEmpty():
            renumbered = joined.withColumn("line_no", F.col("now")).select(
                *existing.columns
            )
            renumbered = renumbered.union(
                accepted.filter("not is_uploaded").drop("is_uploaded")
            )
        pending = lines.join(previous_lines, _LINE_KEY, "left_anti").drop("occurrence")
        other_quarantine = drop_matching(quarantine, "file_name", file_names, "line_no")
        return Load(self, draft, pending, other_quarantine, renumbered)

    def load_outcomes(self, store: Store) -> DataFrame:
        """Return the status of every recorded line. Value columns are null for quarantined lines."""
        accepted = store.read(self.accepted_table).drop("text_hash")
        rejected = store.read(self.quarantine_table).drop("line_text")
        return accepted.unionByName(rejected, allowMissingColumns=True)


@dataclass(frozen=True)
class Load:
    """A single load run that holds the ``pending`` lines to validate and records their outcomes."""

    journal: Journal
    draft: Draft
    pending: DataFrame
    other_quarantine: DataFrame | None = None
    renumbered: DataFrame | None = None

    def write(
        self,
        validated: DataFrame,
        append: Mapping[str, DataFrame],
        overwrite: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Write the outcomes of the validated lines together with the target table changes."""
        journal = self.journal
        append = dict(append)
        overwrite = dict(overwrite or {})
        is_accepted = F.col("status").isin(*journal.accepted)
        outcome_columns = (*POSITION_COLUMNS, *journal.keys, "status")
        rejected = validated.filter(~is_accepted).select(*outcome_columns, "line_text")
        if self.other_quarantine is not None:
            rejected = self.other_quarantine.unionByName(rejected)
        accepted = validated.filter(is_accepted).select(
            *outcome_columns, *journal.values, "text_hash"
        )
        if self.renumbered is None:
            append[journal.accepted_table] = accepted
        else:
            overwrite[journal.accepted_table] = self.renumbered.unionByName(accepted)
        self.draft.write(
            {**append, **overwrite, journal.quarantine_table: rejected}, append
        )
