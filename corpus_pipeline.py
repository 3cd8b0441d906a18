"""Turn raw documents into packed training sequences: classify, apply rules, deduplicate, decontaminate and pack.

Each stage takes a session, the previous stage's output, and the data directory containing `labels.parquet` and
`benchmark.parquet`. Every stage except the last is a filter that leaves all columns unchanged.
Empty input produces empty output, and null text is treated as an empty string. Stages after the first are keyed
on `doc_id`: rows with a null ID are dropped, and rows that share an ID are kept or dropped together.
Every stage loads each text in full, so a task needs memory of a few dozen times the size of the longest text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flightspark.llm.corpus import (
    Workspace,
    configure_session,
    deduplicate_by_id,
    materialize_result,
    exclude_documents,
)
from flightspark.llm.decontamination import find_contamination
from flightspark.llm.jaccard import near_duplicate_groups
from flightspark.llm.packing import assemble_sequences
from flightspark.llm.quality_rules import evaluate_quality
from flightspark.llm.queries import (
    MIN_QUALITY,
    pack_for_training,
    quality_score,
    read_input,
)
from flightspark.sources.files import ensure_parallelism
from flightspark.sources.folders import materialize_parquet


def keep_classified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents accepted by the quality classifier, or all of them if there are no training labels."""
    configure_session(spark)
    return docs.filter(
        quality_score(docs, read_input(spark, sf_dir, "labels")) >= MIN_QUALITY
    )


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the base rules and fall within the perplexity range for their language."""
    configure_session(spark)
    return exclude_documents(docs, evaluate_quality(docs).filter(~col("kept")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row for the smallest `doc_id` in each group."""
    configure_session(spark)
    groups = near_duplicate_groups(docs)
    return exclude_documents(
        deduplicate_by_id(docs), groups.filter(col("doc_id") != col("component_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain a passage from a benchmark item."""
    configure_session(spark)
    return exclude_documents(
        docs, find_contamination(docs, read_input(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its assigned sequence and its offset in that sequence."""
    configure_session(spark)
    return pack_for_training(docs)


STAGES = [
    ("quality_classifier", keep_classified),
    ("quality_rules", keep_by_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the documents in `sf_dir`, materializing each stage's output as Parquet for the next.

    The result assigns every chunk to a sequence but omits token IDs; use `write_sequences` to write those.
    """
    with Workspace(spark) as workspace:
        return materialize_result(
            STAGES[-1][1](spark, _run_filter_stages(spark, sf_dir, workspace), sf_dir),
            "packed-corpus",
        )


def write_sequences(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Run the pipeline and write the training data as two new Parquet tables under `output_dir`, returning both.

    `pieces` is the result of `run`. `sequences` has each `sequence_id` with its `input_ids`, `doc_ids` and `offsets`.
    """
    with Workspace(spark) as workspace:
        packed_df = pack_for_training(
            _run_filter_stages(spark, sf_dir, workspace), with_ids=True
        )
        return materialize_parquet(
            packed_df.drop("ids"), f"{output_dir}/pieces"
        ), materialize_parquet(assemble_sequences(packed_df), f"{output_dir}/sequences")


def _run_filter_stages(
    spark: SparkSession, sf_dir: str, workspace: Workspace
) -> DataFrame:
    """Run every stage except packing, deleting each stage's intermediate tables once its output is written."""
    docs = ensure_parallelism(read_input(spark, sf_dir, "documents"), "doc_id")
    for _, stage in STAGES[:-1]:
        with Workspace(spark) as stage_workspace, stage_workspace.holding_results():
            docs = workspace.stage(stage(spark, docs, sf_dir))
    return docs
