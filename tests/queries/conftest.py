import pandas as pd
import pytest

from tests import brute_force


@pytest.fixture(scope="session")
def splits(small_dir) -> dict[str, pd.DataFrame]:
    """Return the cleaned synthetic trips by split, computed with the DuckDB reference query."""
    trips = brute_force.run_duckdb_query(small_dir, "split_trips")
    return {name: pdf.reset_index(drop=True) for name, pdf in trips.groupby("split")}


@pytest.fixture
def run(spark, small_dir):
    """Return a function that runs a query on the synthetic tables and sorts by the given columns."""

    def run_query(query, *sort_columns: str) -> pd.DataFrame:
        pdf = query(spark, small_dir).toArrow().to_pandas()
        return pdf.sort_values(list(sort_columns) or pdf.columns[0], ignore_index=True)

    return run_query
