"""Keeping a masked person table current without masking everyone again."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardveil.errors import DataValidationError
from wardveil.functions.dates import as_timestamp_ntz
from wardveil.functions.draws import KeyedRandom
from wardveil.plans.masking.clinical import mask_people
from wardveil.sources.store import Store

# The table that lists the people whom the latest run ``inserted`` or ``updated``.
LAST_REFRESH = "last_refresh"


def refresh_people(
    person: DataFrame, copy: Store, draws: KeyedRandom, today: date, up_to: date
) -> None:
    """Bring the masked person table in ``copy`` up to the start of the day ``up_to``.

    The first run masks everyone created before that day. Later runs mask only those created or
    changed since the day that the run before recorded, and merge them in. That day is released
    together with the table, so a stopped run can be started again and a repeated one does nothing.

    Ages are always taken on the first run's ``today``. A person who is masked again thus gets the
    same birthdate, rather than a second one from which the real date could be narrowed down.
    """
    progress = copy.notes.get("refresh")
    if progress is None:
        existing = person.limit(0)
        changed = person.filter(F.col("date_created") < as_timestamp_ntz(up_to))
    else:
        if progress["secret"] != draws.fingerprint():
            raise DataValidationError(
                f"{copy.location.path} was masked with another secret"
            )
        since, today = (date.fromisoformat(progress[key]) for key in ("up_to", "today"))
        if up_to <= since:
            return
        existing = copy.read("person")
        start = as_timestamp_ntz(since)
        changed = person.filter(
            (F.col("date_created") >= start) | (F.col("date_changed") >= start)
        )

    known = existing.select("person_id", F.lit("updated").alias("action"))
    actions = (
        changed.select("person_id").join(known, "person_id", "left").fillna("inserted")
    )
    with copy.draft() as draft:
        # Once written, the list has a known size; if it is short, the table needs no shuffle.
        actions = draft.write({LAST_REFRESH: actions})[LAST_REFRESH]
        unchanged = existing.join(actions, "person_id", "left_anti")
        draft.write(
            {"person": mask_people(changed, draws, today).unionByName(unchanged)}
        )
        draft.notes["refresh"] = {
            "up_to": up_to.isoformat(),
            "today": today.isoformat(),
            "secret": draws.fingerprint(),
        }
