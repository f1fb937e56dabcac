"""Group messages into conversations of bounded size, in depth-first prefix tree order.

Sorting conversations by their turn fingerprints produces that order. The sort uses range
partitioning, which avoids skew even when all conversations share the same prefix.

Turn sizes and hashes are computed before any text is shuffled. This lets a conversation that is too
large for one row be split in parallel, and one with a unique first turn skip the sort. A
conversation that shares only a very common first turn, such as a system prompt, also skips it,
since its own partition has plenty of others to merge it with.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardveil.llm.corpus import (
    Workspace,
    fingerprint,
    shuffle_partitions,
    text_or_empty,
)
from wardveil.operators.joins import drop_matching, flag_possible_matches, keep_matching
from wardveil.operators.numbering import number_within_groups

_TURN_ORDER = ["unnumbered", "turn", "role", "text"]

# Fixed overhead added to each turn's role and text, so empty turns also count towards part size.
TURN_BYTES = 256

# Spark samples range partitioning keys, so partition by a path prefix of this length plus a hash.
_ROUTE_CHARS = 1024

# Thresholds for a common first turn: conversations per task, and fraction of all conversations.
_COMMON_PER_TASK = 32
_COMMON_MIN_FRACTION = 0.001


def turn_fingerprint(message: Column) -> Column:
    """Return a hex-encoded fingerprint of a message's role and text."""
    hash_input = F.concat_ws(":", F.length(message.role), message.role, message.text)
    return F.hex(fingerprint(hash_input))


def _normalize_turns(messages: DataFrame) -> DataFrame:
    return messages.select(
        "conv_id",
        F.xxhash64("conv_id").alias("id_hash"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    ).withColumn("bytes", F.octet_length("role") + F.octet_length("text") + TURN_BYTES)


def _group_turns(turns: DataFrame, part_start: Column, *part_cols: str) -> DataFrame:
    grouped = turns.groupBy("conv_id", *part_cols).agg(
        part_start.cast("bigint").alias("part_start"),
        F.sum("bytes").alias("bytes"),
        F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("messages"),
    )
    return grouped.drop(*part_cols)


def _split_conversations(
    turns: DataFrame, part_bytes: int, workspace: Workspace
) -> DataFrame:
    """Split conversations at turn boundaries, first by turn count and then by cumulative bytes."""
    turns = workspace.keep(turns.withColumn("row_no", F.monotonically_increasing_id()))
    numbered = number_within_groups(
        turns, "place", ["conv_id"], [*_TURN_ORDER, "row_no"], workspace
    )
    running_bytes = F.sum("bytes").over(
        Window.partitionBy("conv_id", "stretch").orderBy("place")
    )
    turn_bucket = F.expr(f"(place - 1) div {part_bytes // TURN_BYTES}")
    byte_bucket = F.floor((running_bytes - F.col("bytes")) / part_bytes)
    bucketed = numbered.withColumn("stretch", turn_bucket).withColumn(
        "piece", byte_bucket
    )
    return _group_turns(bucketed, F.min("place") - 1, "stretch", "piece")


def _depth_first(conversations: DataFrame) -> DataFrame:
    partition_keys = [F.substring("path", 1, _ROUTE_CHARS), F.xxhash64("path")]
    path = F.array_join(F.transform("messages", turn_fingerprint), "")
    return (
        conversations.withColumn("path", path)
        .repartitionByRange(*partition_keys, "conv_id", "part_start")
        .sortWithinPartitions("path", "conv_id", "part_start")
        .drop("path")
    )


def _message_hash(message: Column) -> Column:
    return F.xxhash64(message.role, message.text)


def _find_common_first_turns(summaries: DataFrame) -> list[int]:
    """Return the hashes of the common first turns (at most ``1 / _COMMON_MIN_FRACTION``)."""
    task_threshold = _COMMON_PER_TASK * shuffle_partitions(summaries.sparkSession)
    min_count = max(task_threshold, _COMMON_MIN_FRACTION * summaries.count())
    common_turns = (
        summaries.groupBy("opening").count().filter(F.col("count") >= min_count)
    )
    return [row.opening for row in common_turns.collect()]


def _sort_depth_first(
    conversations: DataFrame, repeated: DataFrame, common: list[int]
) -> DataFrame:
    """Range-sort conversations whose first turn (second, if ``common``) may be in ``repeated``."""
    first, second = (_message_hash(F.get("messages", i)) for i in (0, 1))
    keyed = conversations.withColumn(
        "said", F.when(first.isin(common), second).otherwise(first)
    )
    flagged = flag_possible_matches(keyed, ["said"], repeated, "shared")
    unmatched = flagged.filter("not shared")
    if common:
        unmatched = unmatched.sortWithinPartitions(first, "conv_id", "part_start")
    return unmatched.union(_depth_first(flagged.filter("shared"))).select(
        *conversations.columns
    )


def group_conversations(messages: DataFrame, part_bytes: int) -> DataFrame:
    """Group messages into conversations, ordered depth-first within each partition.

    Returns ``conv_id``, ``part_start``, ``bytes`` and ``messages``. A conversation of up to
    ``part_bytes`` is one row with a null ``part_start``. A larger one is split into parts, each
    exceeding that size by at most one turn, and ``part_start`` is the number of preceding turns.
    """
    if part_bytes < TURN_BYTES:
        raise ValueError(f"part_bytes must be at least {TURN_BYTES}")
    workspace = Workspace(messages.sparkSession)
    turns = _normalize_turns(messages)
    message_hash = _message_hash(F.struct("role", "text")).alias("said")
    turn_stats = workspace.keep(turns.select("id_hash", "bytes", "turn", message_hash))
    first_hash = F.coalesce(F.min_by("said", "turn"), F.min("said")).alias("opening")
    summaries = workspace.keep(
        turn_stats.groupBy("id_hash").agg(F.sum("bytes").alias("bytes"), first_hash)
    )
    oversized = workspace.keep(
        summaries.filter(F.col("bytes") > part_bytes).select("id_hash")
    )
    conversations = _group_turns(
        drop_matching(turns, "id_hash", oversized, _TURN_ORDER), F.lit(None)
    )
    if not oversized.isEmpty():
        to_split = keep_matching(turns, "id_hash", oversized, _TURN_ORDER)
        conversations = conversations.union(
            _split_conversations(to_split, part_bytes, workspace)
        )

    repeated = workspace.keep(
        turn_stats.groupBy("said").count().filter("count > 1").select("said")
    )
    return _sort_depth_first(
        conversations, repeated, _find_common_first_turns(summaries)
    )
