import pytest

from tipforge.cluster.writes import CONCURRENT_WRITERS_CONF, _enable_concurrent_writers


def test_concurrent_writers_skip_sort_until_outermost_context_exits(spark):
    spark.sql(
        "CREATE TABLE dealt (id long, hand long) USING parquet PARTITIONED BY (hand)"
    )

    def explain_insert() -> str:
        return spark.sql(
            "EXPLAIN INSERT INTO dealt SELECT id, id % 3 FROM range(9)"
        ).first()[0]

    with pytest.raises(ZeroDivisionError), _enable_concurrent_writers(spark):
        with _enable_concurrent_writers(spark):
            assert "Sort" not in explain_insert()
        assert "Sort" not in explain_insert()
        raise ZeroDivisionError
    assert "Sort" in explain_insert()


def test_existing_concurrent_writers_conf_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(CONCURRENT_WRITERS_CONF, "5")
    with _enable_concurrent_writers(session):
        assert session.conf.get(CONCURRENT_WRITERS_CONF) == "5"
    assert session.conf.get(CONCURRENT_WRITERS_CONF) == "5"
