"""Five-stage pipeline that builds a training data mix from raw documents.

Each stage processes the full output of the previous stage and is written to Parquet before the next one runs.
"""

from pyspark.sql import DataFrame, SparkSession

from casemill.llm import decontamination, lines, mixing, near_duplicates, quality
from casemill.llm.tables import read_corpus_table
from casemill.session import resolve_output_dir
from casemill.sources.store import (
    get_current_release_path,
    get_latest_version,
    new_release,
    write_parquet,
)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return quality.drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that appear in ten or more documents."""
    return lines.drop_common_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (at least 80% overlap of five-word shingles)."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that every source meets its target."""
    return mixing.mix_corpus(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Rerunning with the same `out_dir` skips completed stages."""
    folder = resolve_output_dir(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not get_latest_version(spark, f"{folder}/{name}").number:
            with new_release(spark, f"{folder}/{name}") as release_path:
                write_parquet(stage(spark, docs, sf_dir), release_path)
        docs = spark.read.parquet(get_current_release_path(spark, f"{folder}/{name}"))
    return docs
