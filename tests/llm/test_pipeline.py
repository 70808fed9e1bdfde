import pytest
from pyspark import TaskContext

import corpus_pipeline
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tipforge.cluster.bounded import create_local_df
from tipforge.cluster.scratch import materialize
from tipforge.sources.workspace import Workspace

ITEM = generate_text(100, 30)
ORIGINAL = generate_text(101, 5_000)
CLEAN_DOCS = {
    None: generate_text(0, 60),
    1: generate_text(1, 150_000),
    **{n: generate_text(n, 100) for n in range(2, 30)},
}
LOW_QUALITY_DOCS = dict(enumerate([*EDGE_CASE_TEXTS, "again and " * 90], 100))
DUPLICATE_DOCS = {200: ORIGINAL, 201: ORIGINAL, 202: f"{ORIGINAL} more"}
CONTAMINATED_DOCS = {300: f"{generate_text(102, 80)} {ITEM}"}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    ids, texts = zip(
        *(CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS).items(),
        (2, CLEAN_DOCS[2]),
        strict=True,
    )
    langs = [["en", "de", None][n % 3] for n in range(len(ids))]
    sources = [["src0", "src1", "other", None][n % 4] for n in range(len(ids))]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, ids, langs, sources)
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df = create_local_df(
        spark, [(1, ITEM), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def _fail_first_task_attempt(df):
    """Return the same rows, forcing a retry by failing each task's first attempt after it emits its output."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This failure is made up for the test.")

    struct_df = df.selectExpr("struct(*) AS whole").coalesce(2)
    return struct_df.mapInArrow(fail_once, struct_df.schema).select("whole.*")


def test_stages_produce_expected_output_under_task_retries(spark, data_dir):
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = materialize(stage(spark, _fail_first_task_attempt(docs_df), data_dir))
        ids_by_stage[name] = collect_sorted_rows(docs_df, "doc_id")
    assert ids_by_stage["quality_rules"] == [
        None,
        1,
        2,
        *range(2, 30),
        *DUPLICATE_DOCS,
        *CONTAMINATED_DOCS,
    ]
    assert ids_by_stage["near_duplicates"] == [*CLEAN_DOCS, 200, *CONTAMINATED_DOCS]
    assert ids_by_stage["decontamination"] == [*CLEAN_DOCS, 200]
    assert (
        set(ids_by_stage["mixing"]) <= {*CLEAN_DOCS, 200}
        and ids_by_stage["mixing"].count(2) == 2
    )
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert set(collect_sorted_rows(docs_df.drop("shard", "slot"))) <= set(
        collect_sorted_rows(input_df)
    )


def test_run_produces_balanced_shards_of_clean_documents(spark, data_dir):
    result_df = corpus_pipeline.run(spark, data_dir)
    assert (
        {2, 200} <= set(collect_sorted_rows(result_df, "doc_id")) <= {*CLEAN_DOCS, 200}
    )
    shard_sizes = collect_sorted_rows(result_df.groupBy("shard").count(), "count")
    assert len(shard_sizes) == 8 and shard_sizes[-1] - shard_sizes[0] <= 1


def test_resume_skips_completed_stages_after_failure(
    spark, data_dir, tmp_path, monkeypatch
):
    def failing_stage(*_):
        raise RuntimeError("This stop is made up for the test.")

    def get_stage_paths() -> list[str]:
        return [workspace.path(name) for name, _ in corpus_pipeline.STAGES]

    first_stage, *_, last_stage = corpus_pipeline.STAGES
    workspace = Workspace(spark, tmp_path)
    cli_args = ["--data-dir", data_dir, "--workspace", str(tmp_path)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [first_stage, last_stage])
    corpus_pipeline.main(cli_args)
    initial_paths = get_stage_paths()

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, (last_stage[0], failing_stage)]
    )
    with pytest.raises(RuntimeError, match="This stop"):
        corpus_pipeline.main(cli_args)
    paths_after_failure = get_stage_paths()
    assert (
        paths_after_failure[0] != initial_paths[0]
        and paths_after_failure[1] == initial_paths[1]
    )

    monkeypatch.setattr(corpus_pipeline, "STAGES", [first_stage, last_stage])
    corpus_pipeline.main([*cli_args, "--resume"])
    assert (
        get_stage_paths()[0] == paths_after_failure[0]
        and get_stage_paths()[1] != initial_paths[1]
    )
    expected_ids = [None, 1, 2, *range(2, 30), *DUPLICATE_DOCS, *CONTAMINATED_DOCS]
    assert collect_sorted_rows(workspace.table("sharding"), "doc_id") == expected_ids
    assert workspace.row_count("sharding") == len(expected_ids)


def test_all_stages_handle_empty_input(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, make_documents_df(spark, []), data_dir)
        assert result_df.isEmpty() and result_df.columns[:4] == [
            "doc_id",
            "text",
            "lang",
            "source",
        ]
