"""Pipeline that turns raw documents into shuffled training shards.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Its
output is written as Parquet and read back as the next stage's ``docs``, so losing an executor
recomputes at most part of one stage. Every stage passes through all columns, regardless of name,
and returns empty output for empty input. See each operator for null, tie and duplicate handling.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tipforge.cluster.files import qualify_path
from tipforge.cluster.scratch import new_scratch_path, temporary_tables
from tipforge.llm import recipe
from tipforge.llm.decontamination import drop_contaminated
from tipforge.llm.quality_rules import drop_low_quality
from tipforge.llm.sharding import shuffle_into_shards
from tipforge.llm.simhash import SimHashSettings, drop_near_duplicates
from tipforge.sources.tables import read_table
from tipforge.sources.workspace import Workspace


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (e.g. null or empty) or have a rejected source."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per group."""
    return drop_near_duplicates(docs, SimHashSettings(shingle_words=4, max_distance=4))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a benchmark item from ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to the target weights, dropping those with no words."""
    return recipe.apply_default_mixture(docs).select("document.*")


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``slot``, overwriting existing columns with those names."""
    return shuffle_into_shards(docs, recipe.NUM_SHARDS, recipe.SEED)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Output tables last until the process exits."""
    return run_stages(Workspace(spark, new_scratch_path(spark, "corpus")), sf_dir)


def run_stages(workspace: Workspace, sf_dir: str, resume: bool = False) -> DataFrame:
    """Write each stage's output under its name, drop its temp tables, and return the final output.

    With ``resume``, a stage is skipped if it already completed on the same input: the same data
    directory for the first stage, or the current version of the upstream table for later stages.
    Changes to the files in that directory or to the recipe are not detected.
    """
    spark = workspace.spark
    docs = read_table(spark, sf_dir, "documents")
    input_path = qualify_path(spark, sf_dir)
    for name, stage in STAGES:
        if not resume or workspace.notes(name).get("origin") != input_path:
            with temporary_tables(spark):
                workspace.write_table(
                    name, stage(spark, docs, sf_dir), origin=input_path
                )
        docs = workspace.table(name)
        input_path = qualify_path(spark, workspace.path(name))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to shuffled training shards."
    )
    parser.add_argument(
        "--data-dir", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument(
        "--workspace", required=True, help="folder that holds all outputs"
    )
    parser.add_argument(
        "--resume", action="store_true", help="reuse the stages that finished"
    )
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("corpus_pipeline").config(
        "spark.ui.enabled", False
    )
    workspace = Workspace(builder.getOrCreate(), args.workspace)
    run_stages(workspace, args.data_dir, args.resume)
    for name, _ in STAGES:
        print(
            f"{name}: {workspace.row_count(name):,} rows in {workspace.path(name)}/parquet"
        )


if __name__ == "__main__":
    main()
