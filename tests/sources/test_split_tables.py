from tests.comparison import collect_sorted_rows


def test_write_split_avoids_sort(spark, workspace, open_files):
    df = spark.range(6, numPartitions=1).selectExpr(
        "id", "if(id % 2 = 0, 'a', 'b') AS side"
    )
    workspace.write_split(df, "side", {"a": "even", "b": "odd"})
    assert open_files[0] > 2
    assert (
        collect_sorted_rows(workspace.table("odd"), "id") == [1, 3, 5]
        and workspace.row_count("even") == 3
    )
