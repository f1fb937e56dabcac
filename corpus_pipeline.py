"""Corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output, and the input data directory.
All stages except the last return a DataFrame with the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession

from wardveil.llm.contamination import drop_contaminated
from wardveil.llm.corpus import Workspace
from wardveil.llm.mixing import mix_documents
from wardveil.llm.near_duplicates import drop_near_duplicates
from wardveil.llm.quality import drop_low_quality
from wardveil.llm.queries import TRAINING_MIX, read_table, stored_token_checksums


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap too much with the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source meets its target share of words."""
    return mix_documents(docs, TRAINING_MIX)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write token files and return checksums of the stored tokens."""
    return stored_token_checksums(docs, target)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet.

    Token files are written to ``target`` if given, or kept in the shared directory until the
    application ends. The first stage drops null and empty texts, and the second drops duplicate
    rows. Extra columns pass through, IDs and sources may be null, and empty input produces files
    with no documents.
    """
    docs = read_table(spark, sf_dir, "documents")
    *transform_stages, (_, write_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in transform_stages:
            docs = workspace.keep(stage(spark, docs, sf_dir))
        return Workspace(spark).keep(write_stage(spark, docs, sf_dir, target))
