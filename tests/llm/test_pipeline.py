"""End-to-end tests for the corpus pipeline."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    create_corpus_df,
    make_doc_rows,
    edge_case_rows,
    generate_text,
)
from tests.support import create_df
from wardveil.llm.corpus import Workspace


def tables(spark, folder, doc_rows, benchmark_rows) -> str:
    create_corpus_df(spark, doc_rows).write.parquet(f"{folder}/documents.parquet")
    create_df(spark, "item_id bigint, text string", benchmark_rows).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    original = generate_text("original", 200)
    question = generate_text("question", 20)
    low_quality, contaminated = (
        "### ".join(original.split()),
        f"{generate_text(1, 60)} {question}",
    )
    texts = [low_quality, original, f"{original} more", contaminated]
    rows = make_doc_rows(texts + [generate_text(n, 100) for n in range(10, 30)])
    rows = [(*row[:3], "one") for row in rows + edge_case_rows()]
    folder = tables(spark, tmp_path, rows, [(1, question)])
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    input_dtypes = docs_df.dtypes
    ids = {row[0] for row in rows}
    removed_ids = []
    with Workspace(spark) as workspace:
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs_df = workspace.keep(stage(spark, docs_df, folder))
            previous_ids, ids = ids, {
                row.doc_id for row in docs_df.select("doc_id").collect()
            }
            removed_ids.append(previous_ids - ids)
            assert docs_df.dtypes == input_dtypes
        expected_counts = docs_df.groupBy("doc_id").count().collect()
    assert removed_ids == [{0, 1001, 1002, 1003, -7}, {2}, {3}, set()]

    output_df = corpus_pipeline.run(spark, folder)
    assert set(output_df.groupBy("doc_id").count().collect()) == set(expected_counts)
    end_offset, total_tokens = output_df.agg(
        F.max(F.col("start") + F.col("n_tokens")), F.sum("n_tokens")
    ).first()
    assert end_offset == total_tokens


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, tables(spark, tmp_path, [], [])).collect() == []
