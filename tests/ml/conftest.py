import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tipforge.cluster.scratch import materialize
from tipforge.ml.training_set import TrainingSet
from tipforge.schema import LABEL

FEATURES = ["a", "b", "flag", "noise", "constant"]


@pytest.fixture(scope="package")
def table() -> pd.DataFrame:
    """Return a dataset whose label has linear, nonlinear and interaction terms.

    Every distinct feature value gets its own bin.
    """
    rng, num_rows = np.random.default_rng(2), 1_200
    a, b, noise = rng.integers(-20, 21, (3, num_rows)) / 10
    flag = (rng.random(num_rows) < 0.3).astype(float)
    label = 3 * a + np.abs(b) * (1 + 2 * flag) + rng.normal(0, 0.3, num_rows)
    columns = dict(zip(FEATURES, (a, b, flag, noise, 0.5), strict=True))
    return pd.DataFrame({"record_no": np.arange(num_rows), **columns, LABEL: label})


@pytest.fixture(scope="package")
def train_rows(table) -> pd.DataFrame:
    return table[:900]


@pytest.fixture(scope="package")
def data(spark, train_rows):
    with TrainingSet(
        materialize(spark.createDataFrame(pa.table(train_rows))), FEATURES
    ) as training_set:
        yield training_set


@pytest.fixture(scope="package")
def validation(spark, table):
    return materialize(spark.createDataFrame(pa.table(table[900:])).coalesce(2))
