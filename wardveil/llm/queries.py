"""Queries that run each corpus job on Parquet tables and summarize it as counts and digests."""

from collections.abc import Iterator
from dataclasses import replace
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from wardveil.llm.boilerplate import remove_boilerplate
from wardveil.llm.chat_trees import _decode_conversations, read_chat_trees
from wardveil.llm.contamination import find_contamination
from wardveil.llm.corpus import KEY, Workspace
from wardveil.llm.languages import identify_languages, train_language_model
from wardveil.llm.mixing import MixConfig, plan_mix
from wardveil.llm.near_duplicates import find_near_duplicate_clusters
from wardveil.llm.quality import score_quality
from wardveil.llm.secret_scan import SECRET_PATTERNS, find_secrets
from wardveil.llm.substrings import remove_repeated_passages
from wardveil.llm.token_files import read_token_files, write_token_files

TRAINING_MIX = MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``input_dir``."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _count(values: Column | str) -> Column:
    return F.size(values).cast("bigint")


def documents_without_boilerplate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources from each document."""
    cleaned = remove_boilerplate(read_table(spark, input_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def _digest_parts(parts: DataFrame) -> DataFrame:
    """Aggregate each conversation's parts: sum the counts and hash the text in the digest columns.

    Partial SHA-256 digests cannot be merged, so parts are hashed in order, one batch at a time.
    """
    schema = parts.drop("part_start").schema
    arrow_schema = to_arrow_schema(schema)

    def aggregate_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
            digests = {"turns_sha256": sha256(), "loss_sha256": sha256()}
            for part in conv_parts:
                counts = {name: count + part[name] for name, count in counts.items()}
                for name, digest in digests.items():
                    digest.update(part[name].encode())
            row = counts | {
                name: digest.hexdigest() for name, digest in digests.items()
            }
            yield pa.RecordBatch.from_pylist([row | {"conv_id": conv_id}], arrow_schema)

    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part_start"
    )
    return sorted_parts.mapInArrow(aggregate_parts, schema)


def compute_chat_digests(trees: DataFrame) -> DataFrame:
    """Reconstruct each conversation from prefix trees and compute its counts and digests."""
    is_unsplit = F.isnull("part_start")

    def hash_if_unsplit(text: Column) -> Column:
        return F.when(is_unsplit, _sha256(text)).otherwise(text)

    turns = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    rows = Workspace(trees.sparkSession).keep(
        read_chat_trees(trees).select(
            "conv_id",
            "part_start",
            _count("turns").alias("n_turns"),
            hash_if_unsplit(F.array_join(turns, "")).alias("turns_sha256"),
            F.length("learned").cast("bigint").alias("loss_chars"),
            hash_if_unsplit(F.col("learned")).alias("loss_sha256"),
            F.length("formatted").cast("bigint").alias("formatted_chars"),
        )
    )
    return (
        rows.where(is_unsplit)
        .drop("part_start")
        .union(_digest_parts(rows.where(~is_unsplit)))
    )


def chat_round_trip(messages: DataFrame) -> DataFrame:
    """Round-trip messages through prefix trees and compute each conversation's digests."""
    return compute_chat_digests(_decode_conversations(messages))


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure each document's benchmark overlap, with a count and digest of the matched items."""
    docs, benchmark = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        _sha256(item_ids).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the near-duplicate cluster of each document."""
    return find_near_duplicate_clusters(read_table(spark, input_dir, "documents"))


def stored_token_checksums(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write token files, read them back, and return each document's location, length and CRC-32.

    Without ``output_dir``, the files are stored in the shared directory until the application ends.
    """
    workspace = Workspace(docs.sparkSession)
    output_dir = output_dir or workspace.path("tokens")
    write_token_files(docs, output_dir)
    stored = read_token_files(docs.sparkSession, output_dir)
    return workspace.keep(stored.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_file_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Round-trip the documents through token files and return their checksums."""
    return stored_token_checksums(read_table(spark, input_dir, "documents"))


def secret_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return counts and a digest of each document's pattern matches, and a list of all its spans.

    Spans cover the whole match, so the span of an assignment starts at the secret's name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    patterns = [replace(pattern, whole_match=True) for pattern in SECRET_PATTERNS]
    return find_secrets(read_table(spark, input_dir, "documents"), patterns).select(
        "doc_id",
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in kinds),
        _sha256(serialize_spans(filter_by_kind(*kinds))).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's main metrics, quality probability and filter decision."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = score_quality(read_table(spark, input_dir, "documents"))
    return scored.select("doc_id", *metric_columns, "base_failed", "kept", "quality")


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train with a third of the documents held out, then predict languages for all documents."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.where(~held_out))
    return identify_languages(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        _count("languages").alias("n_langs"),
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_mix(
        read_table(spark, input_dir, "documents"), TRAINING_MIX
    ).documents.drop(*KEY)


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words in repeated passages and hash the remaining words."""
    cleaned = remove_repeated_passages(read_table(spark, input_dir, "documents"))
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _sha256(words).alias("kept_sha256")
    )
