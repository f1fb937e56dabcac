"""Skew-resistant many-to-one joins.

Skewed keys are common in hospital data: the walk-in customer, a placeholder card number, null.
Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle,
which is not the case when the lookup was just grouped by the join key, so hot keys are salted.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardveil.functions.conditions import all_of
from wardveil.sources.scratch import Scratch

# Salts are hash-partitioned, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 4

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 1 << 21

ColumnNames = str | Sequence[str]


def _as_list(names: ColumnNames) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    execution = df._jdf.queryExecution()
    threshold = (
        execution.sparkSession().sessionState().conf().autoBroadcastJoinThreshold()
    )
    return (
        threshold >= 0
        and int(str(execution.optimizedPlan().stats().sizeInBytes())) <= threshold
    )


def _cast_keys_sql(df: DataFrame, keys: list[str]) -> str:
    """Build SQL that casts the keys to their types in ``df``, so both join sides hash equally."""
    dtypes = dict(df.dtypes)
    return ", ".join(f"try_cast(`{key}` as {dtypes[key]})" for key in keys)


def estimate_salt_counts(df: DataFrame, keys: list[str]) -> Column:
    """Estimate how many salts split each key into chunks smaller than an average partition.

    A single shuffle-free pass computes evenly spaced quantiles of the key hashes, several per
    shuffle partition. The number of quantiles a key occupies is proportional to its share of the
    rows. That number, rounded up to a power of two, is its salt count.
    """
    hash_sql = f"hash({_cast_keys_sql(df, keys)})"
    num_bins = _SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    quantiles = df.selectExpr(f"{hash_sql} as fingerprint").approxQuantile(
        "fingerprint", [(i + 0.5) / num_bins for i in range(num_bins)], 0.25 / num_bins
    )
    hot_hashes = defaultdict(list)
    for key_hash, count in Counter(quantiles).items():
        if count > 1:
            hot_hashes[1 << (count - 1).bit_length()].append(str(int(key_hash)))
    cases = (
        f"when {hash_sql} in ({', '.join(hot_hashes[n])}) then {n}" for n in hot_hashes
    )
    return F.expr(f"case {' '.join(cases)} else 1 end") if hot_hashes else F.lit(1)


def _salt_join_inputs(
    df: DataFrame, lookup_df: DataFrame, salt_count: Column, row_id: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt the rows of hot keys and replicate the matching lookup rows for every salt.

    The salt is a hash rather than a random number, so task retries partition rows identically.
    """
    return (
        df.withColumn("_salt", F.pmod(F.hash(*row_id), salt_count)),
        lookup_df.withColumn("_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))),
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: ColumnNames,
    row_id: ColumnNames,
    how: str = "left",
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup with at most one row per key (left, inner, left_semi or left_anti).

    The join strategy depends on the estimated sizes:

    - If the lookup is small, Spark broadcasts it and ``df`` is not shuffled.
    - If only ``df`` is small, its keys are broadcast to filter the lookup before the shuffle.
    - If both are large, hot keys are salted by ``row_id``, the columns that uniquely identify a
      row. If those are all part of the join key, there can be no skew and salting is skipped.

    Detecting hot keys requires a scan of the key columns. If ``df`` is expensive to compute, pass
    a cheaper DataFrame with the same hot keys as ``hot_in``; it does not affect the result.
    """
    keys = _as_list(on)
    lookup_columns = [] if how in ("left_semi", "left_anti") else lookup_df.columns
    output_columns = [
        *df.columns,
        *(name for name in lookup_columns if name not in keys),
    ]
    if not (df.isStreaming or fits_broadcast(lookup_df)):
        if fits_broadcast(df):
            lookup_df = lookup_df.join(
                F.broadcast(df.select(*keys).distinct()), keys, "left_semi"
            )
        elif not set(_as_list(row_id)) <= set(keys):
            salt_count = estimate_salt_counts(df if hot_in is None else hot_in, keys)
            df, lookup_df = _salt_join_inputs(
                df, lookup_df, salt_count, _as_list(row_id)
            )
            keys.append("_salt")
    return df.join(lookup_df, keys, how).select(*output_columns)


def shuffle_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: ColumnNames,
    row_id: ColumnNames,
    how: str = "left",
) -> DataFrame:
    """Join like ``lookup_join``, but force a sort-merge join and put the key columns first.

    Spark estimates size from compressed files and assumes one element per array. A DataFrame of
    computed arrays can therefore look small while being hundreds of times too large to broadcast.
    """
    keys = _as_list(on)
    if not set(_as_list(row_id)) <= set(keys):
        df, lookup_df = _salt_join_inputs(
            df, lookup_df, estimate_salt_counts(df, keys), _as_list(row_id)
        )
        keys.append("_salt")
    return df.join(lookup_df.hint("merge"), keys, how).drop("_salt")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: ColumnNames,
    left_id: ColumnNames,
    right_id: ColumnNames,
) -> DataFrame:
    """Inner join two DataFrames that may both have many rows per key.

    A key is salted separately for each side on which it is hot, spreading its pairs across tasks.
    Neither side is broadcast, since the tasks scanning the other would then produce all the pairs.
    """
    keys = _as_list(on)
    salt_columns = ["_left_salt", "_salt"]
    left_salts = estimate_salt_counts(left, keys)
    right_salts = estimate_salt_counts(right, keys)
    salted_dfs = _salt_join_inputs(left, right, left_salts, _as_list(left_id))
    left, right = (df.withColumnRenamed("_salt", "_left_salt") for df in salted_dfs)
    right, left = _salt_join_inputs(right, left, right_salts, _as_list(right_id))
    return left.join(right.hint("merge"), [*keys, *salt_columns]).drop(*salt_columns)


def _distinct_keys(keys_df: DataFrame, columns: ColumnNames) -> DataFrame:
    return keys_df.toDF(*_as_list(columns)).distinct()


def keep_matching(
    df: DataFrame, on: ColumnNames, keys_df: DataFrame, row_id: ColumnNames
) -> DataFrame:
    """Return rows whose join key is in ``keys_df`` (semi join). Duplicate keys are allowed."""
    return lookup_join(df, _distinct_keys(keys_df, on), on, row_id, "left_semi")


def drop_matching(
    df: DataFrame, on: ColumnNames, keys_df: DataFrame, row_id: ColumnNames
) -> DataFrame:
    """Return rows whose join key is null or not in ``keys_df`` (anti join)."""
    return lookup_join(df, _distinct_keys(keys_df, on), on, row_id, "left_anti")


def flag_matching(
    df: DataFrame, on: ColumnNames, keys_df: DataFrame, flag: str, row_id: ColumnNames
) -> DataFrame:
    """Add a boolean ``flag`` column indicating whether the row's join key is in ``keys_df``."""
    lookup_df = _distinct_keys(keys_df, on).withColumn(flag, F.lit(True))
    return lookup_join(df, lookup_df, on, row_id).withColumn(
        flag, F.col(flag).isNotNull()
    )


def flag_possible_matches(
    df: DataFrame, on: list[str], keys_df: DataFrame, flag: str
) -> DataFrame:
    """Flag matches with a Bloom filter, without shuffling ``df``. False positives are possible."""
    hash_sql = f"xxhash64({_cast_keys_sql(df, on)})"
    word_index = F.expr(f"pmod(shiftright({hash_sql}, 18), {_BLOOM_FILTER_WORDS})")
    bit_positions = (
        f"int(shiftright({hash_sql}, {shift}) & 63)" for shift in (0, 6, 12)
    )
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_df = (
        keys_df.toDF(*on)
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bitmask).alias("_bits"))
    )
    joined_df = df.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    might_match = bitmask.eqNullSafe(bitmask.bitwiseAND(F.col("_bits")))
    return joined_df.withColumn(flag, might_match).drop("_word", "_bits")


def split_matching(
    df: DataFrame,
    on: ColumnNames,
    keys_df: DataFrame,
    row_id: ColumnNames,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into matched and unmatched rows. Optimized for large inputs with few matches.

    If ``keys_df`` is too large to broadcast, rows rejected by a Bloom filter skip the shuffle,
    and the remaining candidates are joined once for both outputs.
    """
    if fits_broadcast(keys_df):
        return keep_matching(df, on, keys_df, row_id), drop_matching(
            df, on, keys_df, row_id
        )
    flagged_df = flag_possible_matches(df, _as_list(on), keys_df, "_matches")
    flag = F.col("_matches")
    candidates_df = flagged_df.filter(flag).drop("_matches")
    checked_df = scratch.keep(
        flag_matching(candidates_df, on, keys_df, "_matches", row_id)
    )
    unmatched_df = flagged_df.filter(~flag).union(checked_df.filter(~flag))
    return checked_df.filter(flag).drop("_matches"), unmatched_df.drop("_matches")


def attach_lookup_struct(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, str],
    name: str,
    row_id: ColumnNames,
) -> DataFrame:
    """Add the matching lookup row as a struct column ``name``, or null if there is no match.

    ``on`` maps columns of ``df`` to columns of ``lookup_df``. Using a struct distinguishes a
    matched null value from a missing match and avoids column name collisions.
    """
    keys = [F.col(right_key).alias(left_key) for left_key, right_key in on.items()]
    return lookup_join(
        df, lookup_df.select(*keys, F.struct("*").alias(name)), list(on), row_id
    )


def flag_first(
    df: DataFrame,
    keys: ColumnNames,
    order_by: ColumnNames,
    flag: str,
    where: Column | None = None,
    taken: DataFrame | None = None,
) -> DataFrame:
    """Flag the first row per key among those matching ``where``, excluding keys in ``taken``.

    ``order_by`` must uniquely identify a row. A window would send a hot key's rows to one task, so
    this computes the minimum per key, which allows map-side aggregation, and joins it back.
    """
    sort_key = F.struct(*_as_list(order_by))
    eligible_df = df if where is None else df.filter(where)
    first_df = eligible_df.groupBy(*_as_list(keys)).agg(F.min(sort_key).alias(flag))
    if taken is not None:
        first_df = drop_matching(first_df, keys, taken, keys)
    joined_df = lookup_join(df, first_df, keys, order_by)
    return joined_df.withColumn(flag, F.col(flag).eqNullSafe(sort_key))


def upsert(
    existing_df: DataFrame, updates_df: DataFrame, keys: ColumnNames
) -> DataFrame:
    """Replace existing rows that match an update and insert the rest, using null-safe keys.

    Both sides have one row per key, so no skew handling is needed.
    """
    old_df = existing_df.alias("old")
    new_df = updates_df.alias("new")
    keys_match = all_of(
        F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in _as_list(keys)
    )
    return old_df.join(new_df, keys_match, "left_anti").unionByName(updates_df)
