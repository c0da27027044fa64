import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

import corpus_pipeline
from casemill.sources.store import get_current_release_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose


def write_tables(spark, data_dir, rows):
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(
        [(1, prose(500, 30))], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return docs


def test_applies_every_stage_and_skips_completed_stages_on_rerun(
    spark, tmp_path, out, monkeypatch
):
    clean_rows = [
        (seed, f"{prose(seed, 100)}\nAll rights reserved", "abc"[seed % 3])
        for seed in range(30)
    ]
    low_quality_row = (40, prose(40, 100).upper(), "a")
    near_duplicate_row = (41, f"{prose(3, 100)} more", "b")
    contaminated_row = (42, f"{prose(42, 60)} {prose(500, 12)}", "c")
    docs = write_tables(
        spark,
        tmp_path,
        [
            *clean_rows,
            low_quality_row,
            near_duplicate_row,
            contaminated_row,
            *EDGE_CASE_ROWS,
        ],
    )
    mixed_df = corpus_pipeline.run(spark, str(tmp_path), out)

    *stage_dfs, _ = (
        spark.read.parquet(get_current_release_path(spark, f"{out}/{name}"))
        for name, _ in corpus_pipeline.STAGES
    )
    assert all(stage_df.dtypes == docs.dtypes for stage_df in stage_dfs)
    retained_ids = {*range(30), -5, 906, 908, None}
    ids_per_stage = [
        {row.doc_id for row in stage_df.collect()} for stage_df in stage_dfs
    ]
    assert ids_per_stage == [
        retained_ids | {41, 42},
        retained_ids | {41, 42},
        retained_ids | {42},
        retained_ids,
    ]
    assert stage_dfs[1].filter("doc_id = 7").select("text", "n_chars").first() == (
        prose(7, 100),
        len(prose(7, 100)),
    )
    assert {row.doc_id for row in mixed_df.collect()} <= retained_ids and mixed_df.agg(
        F.max("copy")
    ).first()[0] == 2

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    assert corpus_pipeline.run(spark, str(tmp_path), out).count() == mixed_df.count()


def test_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
