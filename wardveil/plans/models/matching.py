"""Record linkage of lab patients to clinical people by name, gender, birthdate and address.

Candidates are generated by blocking on *match keys*: field combinations chosen so that, for any
mistyped or missing field, at least one key does not depend on it. Everyone who shares a key with a
lab patient is a candidate, since any of them may be the true match and competing candidates lower
the score. People identical in every compared field are deduplicated and weighted by their count.
The cost per key value is therefore its lab patients times its distinct people, and hot keys are
spread across tasks.

Each candidate pair is compared field by field and scored by a logistic regression on the agreement
levels. The model is trained on lab patients with known links.

The number of pairs grows quadratically, so pairs are neither shuffled nor materialized. Instead,
profiles are shuffled by key, and the task that generates a pair also compares and partially
aggregates it. Only pairs involving ``listed`` profiles, which have a duplicate ID or belong to a
person with too many names to inline, are materialized and grouped by ID.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from wardveil.catalog import NAME_COLUMNS
from wardveil.functions import ColumnOrName
from wardveil.functions.conditions import first_match
from wardveil.functions.text import empty_to_null, folded, initial
from wardveil.operators import union_all
from wardveil.operators.joins import (
    attach_lookup_struct,
    flag_matching,
    keep_matching,
    lookup_join,
    many_to_many_join,
)
from wardveil.session import small_methods
from wardveil.sources.scratch import Scratch

# ``letters`` hashes the letter sets of the given and family names, in either order, so it tolerates
# doubled and transposed letters. ``name`` is either of the two names. A stricter version of one of
# these keys, such as both names plus the birthdate, would add no candidates.
MATCH_KEYS = (
    ("letters",),
    ("name", "birthdate"),
    ("name", "middle", "district"),
    ("name", "town", "district"),
    ("birthdate", "gender", "town"),
)

# Prior log-odds weights for each field's agreement levels. Level 0 always means "missing on either
# side"; the remaining levels range from exact match to mismatch.
PRIOR_WEIGHTS = {
    "given": (0.0, 3.0, 2.0, -2.0),
    "family": (0.0, 3.0, 2.0, -2.0),
    "middle": (0.0, 2.0, 1.0, -2.0),
    "birthdate": (0.0, 5.0, 3.0, 1.0, -1.0, -4.0),
    "gender": (0.0, 0.5, -2.0),
    "towns": (0.0, 3.0, -2.0),
    "districts": (0.0, 1.0, -2.0),
}
PRIOR_INTERCEPT = -7.0

# Strength of the L2 regularization towards the prior weights.
PRIOR_STRENGTH = 0.5

_MAX_EDIT_DISTANCE = 2
_NEWTON_STEPS = 50
_PROFILE_KEY = ("person_id", "name_id")
_LOCATION_FIELDS = ("town", "district")
_NAME_FIELDS = ("given", "middle", "family", "letters")
_PERSON_FIELDS = ("gender", "birthdate", "towns", "districts")

# A person's names are inlined in each of their profiles up to this limit. Does not affect results.
_MAX_INLINE_NAMES = 8

# Odds are split into integer multiples of these units so that their sum is order-independent.
_SUM_UNITS = (2.0**26, 1.0, 2.0**-26, 2.0**-52)

# Maps per-field agreement levels to the log odds of a match.
Model = Callable[[Mapping[str, Column]], Column]


def _normalize_text(text: ColumnOrName) -> Column:
    return empty_to_null(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", ""))


def _hash_letter_sets() -> Column:
    """Hash the letter sets of the given and family names, ignoring the order of the names."""
    names = F.col("given"), F.col("family")
    letter_sets = (
        F.array_join(F.array_distinct(F.sort_array(F.split(name, ""))), "")
        for name in names
    )
    both_present = names[0].isNotNull() & names[1].isNotNull()
    return F.when(both_present, F.xxhash64(F.sort_array(F.array(*letter_sets))))


def _profile_columns(
    name_cols: Sequence[str], birthdate_col: str, towns: Column, districts: Column
) -> list[Column]:
    def normalize_locations(values: Column) -> Column:
        return F.array_distinct(
            F.filter(F.transform(values, folded), lambda value: value != "")
        )

    return [
        *(
            _normalize_text(name).alias(part)
            for name, part in zip(name_cols, ("given", "middle", "family"))
        ),
        initial(F.trim("gender")).alias("gender"),
        F.col(birthdate_col).alias("birthdate"),
        normalize_locations(towns).alias("towns"),
        normalize_locations(districts).alias("districts"),
    ]


def build_clinical_profiles(person: DataFrame, person_name: DataFrame) -> DataFrame:
    """Build one profile per current or former name, or one with null names if a person has none."""
    location_cols = ("addresses.address2", "addresses.district")
    people = person.select("person_id", "gender", "birthdate", *location_cols)
    named = lookup_join(person_name, people, "person_id", "person_name_id", "inner")
    unnamed = people.join(
        person_name.select("person_id").distinct(), "person_id", "left_anti"
    )
    profiles = named.unionByName(unnamed, allowMissingColumns=True).select(
        "person_id",
        F.coalesce("person_name_id", F.lit(0)).alias("name_id"),
        *_profile_columns(
            NAME_COLUMNS, "birthdate", F.col("address2"), F.col("district")
        ),
    )
    return profiles.withColumn("letters", _hash_letter_sets())


def build_lab_profiles(lab_person: DataFrame) -> DataFrame:
    """Build one profile per lab person, excluding their UUID and card number."""

    def get_address_values(level: str) -> Column:
        return F.filter(
            "address_lines", lambda line: line.level_name == level
        ).line_value

    name_cols = ("first_name", "middle_name", "last_name")
    return lab_person.select(
        "lab_person_id",
        *_profile_columns(
            name_cols,
            "birth_date",
            get_address_values("level2"),
            get_address_values("level3"),
        ),
    ).withColumn("letters", _hash_letter_sets())


def _hash_field(field: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.xxhash64(F.lit(field), value))


def _with_match_keys(profiles: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per profile and hashed match key, skipping keys with a null field.

    Each field is hashed once. A key is the XOR of its field hashes, so it is null if any field is
    null. Keys that include a location are generated for each of the profile's locations.
    """
    fields = ("letters", "middle", "gender", "birthdate")
    hashes = {field: _hash_field(field, F.col(field)) for field in fields}
    hashes |= {name: _hash_field("name", F.col(name)) for name in ("given", "family")}
    hashes["family"] = F.when(
        ~F.col("family").eqNullSafe(F.col("given")), hashes["family"]
    )
    hashed_profiles = profiles.withColumns(hashes)

    def get_location_fields(key: Sequence[str]) -> list[str]:
        return [field for field in _LOCATION_FIELDS if field in key]

    def explode_keys(
        location_fields: Sequence[str], keys: Iterable[Sequence[str]]
    ) -> DataFrame:
        df = hashed_profiles
        for field in location_fields:
            df = df.withColumn(field, F.explode(f"{field}s"))
            df = df.withColumn(field, _hash_field(field, F.col(field)))
        key_hashes = (
            F.expr(" ^ ".join(name if part == "name" else part for part in key))
            for key in keys
            for name in (("given", "family") if "name" in key else (None,))
        )
        return df.select(
            *passthrough_cols, F.explode(F.array(*key_hashes)).alias("key")
        )

    key_groups = groupby(
        sorted(MATCH_KEYS, key=get_location_fields), get_location_fields
    )
    return union_all(explode_keys(*group) for group in key_groups).filter(
        F.col("key").isNotNull()
    )


def _first_shared_key(left: Column, right: Column) -> Column:
    """Return the hash of the first key two profiles share, in a fixed order, or null if none."""

    def get_shared_value(field: str) -> Column:
        if field == "name":
            names = left.given, left.family
            return first_match(
                [(name.isin(right.given, right.family), name) for name in names]
            )
        if field in _LOCATION_FIELDS:
            left_values = left[f"{field}s"]
            right_values = right[f"{field}s"]
            first = F.get(left_values, 0)
            common = F.get(F.array_intersect(left_values, right_values), 0)
            return F.when(F.array_contains(right_values, first), first).when(
                F.array_size(left_values) > 1, common
            )
        return F.when(left[field] == right[field], left[field])

    hashes = {
        field: _hash_field(field, get_shared_value(field))
        for field in set().union(*MATCH_KEYS)
    }
    keys = (
        reduce(lambda a, b: a.bitwiseXOR(b), map(hashes.get, key)) for key in MATCH_KEYS
    )
    return F.coalesce(*keys)


def find_representatives(clinical: DataFrame) -> DataFrame:
    """Map each person to a representative (``stand_in``) of everyone with identical profiles.

    ``names`` is the person's name count and ``people`` is the size of their group. Profile hashes
    are summed so they can be aggregated before the shuffle, however many profiles a person has.
    """
    fields = (
        F.sort_array(f).alias(f) if f[:-1] in _LOCATION_FIELDS else f
        for f in PRIOR_WEIGHTS
    )
    profile = F.to_json(F.struct(*fields))
    hash_cols = ["low", "high"]
    sums = (
        F.sum(F.xxhash64(F.lit(h), profile).cast("decimal(38)")).alias(h)
        for h in hash_cols
    )
    fingerprints = clinical.groupBy("person_id").agg(*sums, F.count("*").alias("names"))
    groups = fingerprints.groupBy(*hash_cols).agg(
        F.min("person_id").alias("stand_in"), F.count("*").alias("people")
    )
    return lookup_join(fingerprints, groups, hash_cols, "person_id", "inner").drop(
        *hash_cols
    )


def _with_other_names(clinical: DataFrame) -> DataFrame:
    """Inline a person's ``other_names`` in each profile, or flag all their profiles ``listed``."""
    overflow_key = F.when(F.col("names") > _MAX_INLINE_NAMES, F.col("name_id"))
    names = F.collect_list(F.struct("name_id", *_NAME_FIELDS))
    with_names = clinical.withColumn(
        "own", names.over(Window.partitionBy("person_id", overflow_key))
    )
    new_cols = {
        "other_names": F.filter("own", lambda name: name.name_id != F.col("name_id")),
        "listed": F.size(F.array_distinct("own.name_id")) < F.col("names"),
    }
    return with_names.withColumns(new_cols).drop("own", "names")


def _join_on_match_keys(lab: DataFrame, clinical: DataFrame) -> DataFrame:
    """Pair profiles not flagged ``listed``, as ``ours`` (lab) and ``theirs`` (clinical).

    A pair joins on every key it shares, so it is deduplicated by keeping only the first shared key.
    """

    def build_join_side(profiles: DataFrame, side: str) -> DataFrame:
        unlisted = profiles.filter(~F.col("listed")).drop("listed")
        return _with_match_keys(unlisted.withColumn(side, F.struct("*")), side)

    clinical_keys = build_join_side(clinical, "theirs")
    lab_keys = build_join_side(lab, "ours")
    pairs = many_to_many_join(
        clinical_keys, lab_keys, "key", "theirs.person_id", "ours.lab_person_id"
    )
    return pairs.filter(
        F.col("key").eqNullSafe(_first_shared_key(F.col("ours"), F.col("theirs")))
    )


def generate_candidates(
    lab: DataFrame, clinical: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the distinct pairs of lab and clinical profiles that share a match key."""
    lab_keys = scratch.keep(_with_match_keys(lab, "lab_person_id"))
    clinical_keys = _with_match_keys(clinical, *_PROFILE_KEY)
    # Salting replicates a hot key's clinical rows to every salt, so the inner join loses no pairs.
    pairs = lookup_join(lab_keys, clinical_keys, "key", "lab_person_id", "inner")
    return scratch.keep(pairs.drop("key").distinct())


def _agreement_level(*conditions: Column) -> Column:
    """Return the 1-based index of the first true condition, ordered from strongest to weakest.

    The level is 0 if the first condition is null, and ``len(conditions) + 1`` if none is true.
    """
    rules = [(condition, level) for level, condition in enumerate(conditions, start=1)]
    return first_match([(conditions[0].isNull(), 0), *rules], len(conditions) + 1)


def _compare_profiles(left: Column, right: Column) -> dict[str, Column]:
    """Return the per-field agreement levels of two profiles."""

    def is_fuzzy_match(a: Column, b: Column) -> Column:
        return F.levenshtein(a, b, _MAX_EDIT_DISTANCE) >= 0

    def compare_names(a: Column, b: Column) -> Column:
        return _agreement_level(a == b, is_fuzzy_match(a, b))

    def compare_locations(field: str) -> Column:
        both_present = (F.array_size(left[field]) > 0) & (
            F.array_size(right[field]) > 0
        )
        return _agreement_level(
            F.when(both_present, F.arrays_overlap(left[field], right[field]))
        )

    cross_match = (left.given == right.family) | (left.family == right.given)
    direct_match = left.given.eqNullSafe(right.given) | left.family.eqNullSafe(
        right.family
    )
    is_swapped = cross_match & ~direct_match
    days_apart = F.abs(F.datediff(left.birthdate, right.birthdate))
    same_day_of_month = F.day(left.birthdate) == F.day(right.birthdate)
    return {
        "given": compare_names(
            F.when(is_swapped, left.family).otherwise(left.given), right.given
        ),
        "family": compare_names(
            F.when(is_swapped, left.given).otherwise(left.family), right.family
        ),
        "middle": compare_names(left.middle, right.middle),
        "birthdate": _agreement_level(
            # Estimated birthdates cluster on 1 January, so a match on that day is weaker evidence.
            F.when(
                days_apart.isNotNull(),
                (days_apart == 0) & (F.dayofyear(left.birthdate) > 1),
            ),
            days_apart == 0,
            (days_apart <= 31) | (same_day_of_month & (days_apart <= 2 * 366)),
            days_apart <= 3 * 366,
        ),
        "gender": _agreement_level(left.gender == right.gender),
        "towns": compare_locations("towns"),
        "districts": compare_locations("districts"),
    }


def _agreement_columns() -> list[Column]:
    levels = _compare_profiles(F.col("ours"), F.col("theirs"))
    return [levels[field].alias(field) for field in PRIOR_WEIGHTS]


def compare(pairs: DataFrame, lab: DataFrame, clinical: DataFrame) -> DataFrame:
    """Return each pair's per-field agreement levels and the number of ``people`` it represents."""
    pairs = attach_lookup_struct(
        pairs,
        clinical,
        dict(zip(_PROFILE_KEY, _PROFILE_KEY)),
        "theirs",
        "lab_person_id",
    )
    pairs = pairs.join(
        lab.select("lab_person_id", F.struct("*").alias("ours")), "lab_person_id"
    )
    return pairs.select(
        "lab_person_id", "person_id", "theirs.people", *_agreement_columns()
    )


def _compare_listed(
    lab: DataFrame, clinical: DataFrame, scratch: Scratch
) -> list[DataFrame]:
    """Compare the pairs that ``_join_on_match_keys`` excludes, returning up to two DataFrames."""
    is_listed = F.col("listed")
    subsets = (lab.filter(is_listed), clinical), (
        lab.filter(~is_listed),
        clinical.filter(is_listed),
    )
    return [
        scratch.keep(
            compare(
                generate_candidates(lab_df, clinical_df, scratch), lab_df, clinical_df
            )
        )
        for lab_df, clinical_df in subsets
        if not (lab_df.isEmpty() or clinical_df.isEmpty())
    ]


def _fit_logistic_regression(patterns: Sequence[Row]) -> np.ndarray:
    """Fit a logistic regression with damped Newton steps, regularized towards the prior weights."""
    prior = np.concatenate([[PRIOR_INTERCEPT], *PRIOR_WEIGHTS.values()])
    one_hot = [
        np.eye(len(levels))[[pattern[field] for pattern in patterns]]
        for field, levels in PRIOR_WEIGHTS.items()
    ]
    features = np.hstack([np.ones((len(patterns), 1)), *one_hot])
    pair_counts = np.array([pattern.pairs for pattern in patterns])
    match_counts = np.array([pattern.matches for pattern in patterns])
    weights = prior.copy()
    for _ in range(_NEWTON_STEPS):
        probs = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        gradient = features.T @ (
            match_counts - pair_counts * probs
        ) - PRIOR_STRENGTH * (weights - prior)
        hessian = features.T @ (features * (pair_counts * probs * (1 - probs))[:, None])
        step = np.linalg.solve(hessian + PRIOR_STRENGTH * np.eye(len(prior)), gradient)
        weights += step / max(1.0, np.abs(step).max())
    return weights


def train(
    lab: DataFrame,
    clinical: DataFrame,
    listed_pairs: Sequence[DataFrame],
    known_links: DataFrame,
) -> Model:
    """Train on the candidate pairs of ``known_links``, including those in ``listed_pairs``.

    Pairs with the same agreement levels are interchangeable, so Spark aggregates them into counts
    for at most 10,368 patterns. The counts are exact, which makes training deterministic.
    """
    labels = known_links.select("lab_person_id", F.col("person_id").alias("true_id"))
    pairs = _join_on_match_keys(
        lab.join(labels, "lab_person_id"), clinical.drop("name_id", "other_names")
    )
    pairs = pairs.select(
        "ours.true_id", "theirs.person_id", "theirs.people", *_agreement_columns()
    )
    labeled_listed_pairs = (
        df.join(labels, "lab_person_id").drop("lab_person_id") for df in listed_pairs
    )
    patterns = (
        union_all([pairs, *labeled_listed_pairs])
        .groupBy(*PRIOR_WEIGHTS)
        .agg(
            F.sum("people").alias("pairs"),
            F.count_if(F.col("person_id") == F.col("true_id")).alias("matches"),
        )
    )
    fitted_weights = (
        _fit_logistic_regression(sorted(patterns.collect())).round(6).tolist()
    )

    def predict_log_odds(agreement: Mapping[str, Column]) -> Column:
        weights = iter(fitted_weights)
        log_odds = F.lit(next(weights))
        for field, levels in PRIOR_WEIGHTS.items():
            log_odds += F.get(F.lit([next(weights) for _ in levels]), agreement[field])
        return log_odds

    return predict_log_odds


def score_candidates(
    lab: DataFrame, clinical: DataFrame, listed_pairs: Sequence[DataFrame], model: Model
) -> DataFrame:
    """Score each lab person's candidates by the ``odds`` of their best name that shares a key.

    The result has one row per pair, so aggregate it before any shuffle.
    """
    left = F.col("ours")
    right = F.col("theirs")
    log_odds = F.col("log_odds")

    def is_better_match(name: Column) -> Column:
        alt_profile = F.struct(
            *(name[field].alias(field) for field in _NAME_FIELDS),
            *(right[field].alias(field) for field in _PERSON_FIELDS),
        )
        rank = F.struct(
            model(_compare_profiles(left, alt_profile)).alias("log_odds"),
            name.name_id.alias("id"),
        )
        is_candidate = _first_shared_key(left, alt_profile).isNotNull()
        return is_candidate & (rank > F.struct(log_odds, right.name_id.alias("id")))

    def score_listed_pairs(pairs: DataFrame) -> DataFrame:
        requested = keep_matching(
            pairs, "lab_person_id", lab.select("lab_person_id"), "person_id"
        )
        max_log_odds = F.max(model({field: F.col(field) for field in PRIOR_WEIGHTS}))
        return requested.groupBy("lab_person_id", "person_id", "people").agg(
            F.exp(max_log_odds).alias("odds")
        )

    scored = _join_on_match_keys(lab, clinical).withColumn(
        "log_odds", model(_compare_profiles(left, right))
    )
    odds = F.when(F.exists(right.other_names, is_better_match), 0.0).otherwise(
        F.exp(log_odds)
    )
    scored = scored.select(
        "ours.lab_person_id", "theirs.person_id", "theirs.people", odds.alias("odds")
    )
    return union_all([scored, *map(score_listed_pairs, listed_pairs)])


def _deterministic_sum(value: Column) -> Column:
    """Sum doubles independently of row order, without requiring a sort."""
    rounded = [F.rint(value / unit) * unit for unit in _SUM_UNITS]
    parts = [finer - coarser for coarser, finer in pairwise([0.0, *rounded])]
    return sum(F.sum(part) for part in reversed(parts))


def select_best_matches(candidates: DataFrame) -> DataFrame:
    """Return each lab person's best candidate if its match probability exceeds 0.5.

    The probability is normalized over all candidates and the possibility of no match.
    """
    score = F.max("odds") / (1 + _deterministic_sum(F.col("odds") * F.col("people")))
    scored = candidates.groupBy("lab_person_id").agg(
        F.max_by("person_id", "odds").alias("person_id"), score.alias("score")
    )
    return scored.filter(F.col("score") > 0.5)


def propose_matches(
    tables: Mapping[str, DataFrame],
    known_links: DataFrame,
    scratch: Scratch,
    requested_ids: DataFrame | None = None,
) -> DataFrame:
    """Return a ``person_id`` and ``score`` for each lab person with a likely match.

    ``known_links`` holds the ``lab_person_id`` and ``person_id`` pairs to train on.
    ``requested_ids`` holds the ``lab_person_id`` values to match; by default, all are matched.
    """
    id_col = "lab_person_id"
    lab = build_lab_profiles(tables["lab_person"]).filter(F.col(id_col).isNotNull())
    duplicate_ids = lab.groupBy(id_col).count().filter("count > 1").select(id_col)
    lab = scratch.keep(flag_matching(lab, id_col, duplicate_ids, "listed", id_col))
    clinical = scratch.keep(
        build_clinical_profiles(tables["person"], tables["person_name"])
    )
    representative_lookup = scratch.keep(find_representatives(clinical))
    representatives = representative_lookup.filter("person_id = stand_in").drop(
        "stand_in"
    )
    clinical = lookup_join(clinical, representatives, "person_id", "name_id", "inner")
    clinical = scratch.keep(_with_other_names(clinical))
    known_links = lookup_join(
        known_links, representative_lookup, "person_id", id_col, "inner"
    )
    known_links = scratch.keep(
        known_links.select(id_col, F.col("stand_in").alias("person_id"))
    )
    listed_pairs = _compare_listed(lab, clinical, scratch)
    with small_methods(lab.sparkSession):
        model = train(lab, clinical, listed_pairs, known_links)
        if requested_ids is not None:
            lab = scratch.keep(
                keep_matching(lab, id_col, requested_ids.select(id_col), id_col)
            )
        return scratch.keep(
            select_best_matches(score_candidates(lab, clinical, listed_pairs, model))
        )
