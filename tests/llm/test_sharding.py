import itertools
import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tipforge.cluster.scratch import materialize
from tipforge.llm import sharding
from tipforge.llm.sharding import CommunicationMatrix, shuffle_into_shards, write_shards


@pytest.fixture(scope="module")
def numbers(spark):
    return materialize(spark.range(20_003, numPartitions=3))


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    population = np.array([3, 0, 2, 4])
    sample_counts = Counter(
        tuple(sharding.sample_hypergeometric(rng, population, 4).tolist())
        for _ in range(8_000)
    )
    for sample, count in sample_counts.items():
        probability = math.prod(map(math.comb, population, sample)) / math.comb(9, 4)
        assert sum(sample) == 4 and count / 8_000 == pytest.approx(
            probability, abs=0.015
        )
    large_sample = sharding.sample_hypergeometric(
        rng, np.array([3 * 10**12, 10**12]), 2 * 10**12
    )
    assert large_sample.sum() == 2 * 10**12 and large_sample[0] == pytest.approx(
        1.5e12, rel=1e-5
    )


def test_separately_sampled_matrix_rows_sum_to_block_and_shard_sizes():
    block_starts = np.array([0, 1, 700, 705, 900, 1_000])
    shard_sizes = np.array([0, 400, 250, 349, 1])
    matrix = np.array(
        [
            CommunicationMatrix(block_starts, shard_sizes, 7).row(block)
            for block in range(5)
        ]
    )
    assert list(matrix.sum(0)) == list(shard_sizes) and list(matrix.sum(1)) == list(
        np.diff(block_starts)
    )


def test_shard_assignments_are_uniformly_distributed():
    def assign_shards(seed: int) -> tuple:
        matrix = CommunicationMatrix(np.array([0, 2, 3, 4]), np.array([1, 2, 1]), seed)
        return tuple(
            np.concatenate([matrix.destinations(block) for block in range(3)]).tolist()
        )

    assignment_counts = Counter(map(assign_shards, range(3_600)))
    assert set(assignment_counts) == set(itertools.permutations([0, 1, 1, 2]))
    assert (
        240 < min(assignment_counts.values()) and max(assignment_counts.values()) < 360
    )


def test_shards_have_exact_sizes_and_are_uncorrelated_with_input_order(
    numbers, monkeypatch
):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 1_500)
    sharded_df = shuffle_into_shards(numbers, 8)
    assert get_physical_plan(sharded_df).count("Exchange") == 1
    sharded_pdf = sharded_df.toPandas()
    shard_sizes = [2_501] * 3 + [2_500] * 5
    assert list(sharded_pdf.shard) == list(np.repeat(range(8), shard_sizes))
    assert list(sharded_pdf.slot) == [
        slot for size in shard_sizes for slot in range(size)
    ]
    assert sorted(sharded_pdf.id) == list(range(20_003))
    for series in (sharded_pdf.shard, sharded_pdf.slot, sharded_pdf.id.shift()):
        assert abs(sharded_pdf.id.corr(series)) < 0.03


def test_output_depends_on_seed_but_not_on_partitioning(spark, numbers):
    baseline_rows = collect_sorted_rows(shuffle_into_shards(numbers, 3, seed=1))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        assert (
            collect_sorted_rows(shuffle_into_shards(numbers, 3, seed=1))
            == baseline_rows
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert collect_sorted_rows(shuffle_into_shards(numbers, 3, seed=2)) != baseline_rows


def test_shard_files_preserve_slot_order(numbers, tmp_path):
    write_shards(shuffle_into_shards(numbers, 3), str(tmp_path / "shards"))
    part_files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [
        slot
        for part_file in part_files
        for slot in pq.read_table(part_file)["slot"].to_pylist()
    ]
    assert len(part_files) > 1 and slots == list(range(6_668))


def test_assigns_all_edge_case_rows_when_shards_outnumber_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 200_000)] * 2
    df = with_conflicting_columns(make_documents_df(spark, texts, [None] * 14))
    sharded_df = shuffle_into_shards(
        df.selectExpr("*", "'x' AS Shard", "-1 AS slot"), 20
    )
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == collect_sorted_rows(
        df
    )
    assert collect_sorted_rows(sharded_df, "shard", "slot") == [
        (shard, 0) for shard in range(14)
    ]


def test_empty_input_returns_no_rows(spark):
    assert shuffle_into_shards(make_documents_df(spark, []), 8).isEmpty()
