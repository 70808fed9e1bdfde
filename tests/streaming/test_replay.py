from tests.comparison import collect_sorted_rows
from tipforge.streaming.replay import replay, create_replay_folder


def test_replay_partitions_rows_into_batches_without_sort(spark, open_files):
    df = spark.range(60, numPartitions=2)
    folder = create_replay_folder(df)
    replay(df, folder.append_rows)
    assert open_files[0] > 3
    assert collect_sorted_rows(folder.rows(), "id") == list(range(60))
