"""Brute-force NumPy reference implementations of the library's Spark computations."""

import itertools
import math
from typing import NamedTuple

import numpy as np
import pandas as pd

from tests.comparison import connect
from tipforge.queries import sql
from tipforge.schema import BOROUGHS, LABEL, NUMERIC_INPUTS


def run_duckdb_query(data_dir: str, name: str) -> pd.DataFrame:
    """Run the named query in DuckDB, sorting the result by ``record_no`` if present."""
    result = (
        connect(data_dir).sql(sql.build_statement(name)).to_arrow_table().to_pandas()
    )
    return (
        result.sort_values("record_no", ignore_index=True)
        if "record_no" in result
        else result
    )


def encode(train: pd.DataFrame, df: pd.DataFrame) -> pd.DataFrame:
    features = {}
    for name in NUMERIC_INPUTS:
        if train[name].notna().any():
            imputed = train[name].fillna(train[name].median())
            scale = imputed.std(ddof=0) if imputed.nunique() > 1 else 1.0
            features[name] = (
                df[name].fillna(train[name].median()) - imputed.mean()
            ) / scale
    for name in BOROUGHS:
        features |= {
            f"{name}_{value}": df[name] == value for value in sorted(set(train[name]))
        }
    return pd.DataFrame(features).astype(float)


class LinearFit(NamedTuple):
    weights: np.ndarray
    intercept: float

    def predict(self, features) -> np.ndarray:
        return np.asarray(features) @ self.weights + self.intercept


def fit_least_squares(features, labels, alpha: float = 0.0) -> LinearFit:
    """Fit minimum-norm least squares; ``alpha`` adds a ridge penalty via row augmentation."""
    x = np.asarray(features, float)
    y = np.asarray(labels, float)
    augmented = np.vstack([x - x.mean(axis=0), math.sqrt(alpha) * np.eye(x.shape[1])])
    weights = np.linalg.lstsq(
        augmented, np.append(y - y.mean(), np.zeros(x.shape[1])), 1e-9
    )[0]
    return LinearFit(weights, y.mean() - weights @ x.mean(axis=0))


def fit_linear_model(train: pd.DataFrame, alpha: float) -> LinearFit:
    return fit_least_squares(encode(train, train), train[LABEL], alpha)


def metrics(actual, predicted) -> dict[str, float]:
    errors = np.asarray(actual) - predicted
    return {
        "mae": np.abs(errors).mean(),
        "rmse": math.sqrt(np.square(errors).mean()),
        "median_ae": np.median(np.abs(errors)),
        "r2": 1 - np.square(errors).mean() / np.var(actual),
    }


def encode_with_deployed_encoder(encoder: list[dict], df: pd.DataFrame) -> pd.DataFrame:
    features = {}
    for entry in encoder:
        column = df[entry["input_name"]]
        raw = (column == entry["category"]) if entry["is_indicator"] else column
        imputed = raw.astype(float).where(column.notna(), entry["fill_value"])
        features[entry["feature"]] = (imputed - entry["center"]) / entry["spread"]
    return pd.DataFrame(features)


def exact_shapley_values(
    forest: list[dict], features: pd.DataFrame
) -> tuple[pd.DataFrame, float]:
    """Return exact Shapley values and the base value by enumerating all feature subsets."""
    nodes = {node["node_id"]: node for node in forest}
    names = list(features)

    def expected_value(node: dict, subset: frozenset) -> np.ndarray:
        if node["is_leaf"]:
            return np.full(len(features), node["node_value"])
        left = nodes[node["left_id"]]
        right = nodes[node["right_id"]]
        p_left = left["n_rows"] / node["n_rows"]
        if node["feature"] in subset:
            p_left = (features[node["feature"]] <= node["threshold"]).to_numpy(float)
        return p_left * expected_value(left, subset) + (1 - p_left) * expected_value(
            right, subset
        )

    roots = [node for node in forest if node["node_depth"] == 0]
    sizes = range(len(names) + 1)
    subsets = [
        frozenset(s) for size in sizes for s in itertools.combinations(names, size)
    ]
    subset_values = {
        s: np.mean([expected_value(root, s) for root in roots], axis=0) for s in subsets
    }
    shap_values = dict.fromkeys(names, 0.0)
    for subset in subsets[:-1]:
        weight = 1 / len(names) / math.comb(len(names) - 1, len(subset))
        for name in set(names) - subset:
            shap_values[name] += weight * (
                subset_values[subset | {name}] - subset_values[subset]
            )
    return pd.DataFrame(shap_values), subset_values[frozenset()][0]


def compute_cdf_distances(baseline, current) -> tuple[float, float]:
    """Return the Kolmogorov-Smirnov and Wasserstein distances."""
    grid = np.union1d(baseline, current)
    cdfs = [
        np.searchsorted(np.sort(s), grid, "right") / len(s) for s in (baseline, current)
    ]
    cdf_diffs = np.abs(cdfs[0] - cdfs[1])
    return cdf_diffs.max(), cdf_diffs[:-1] @ np.diff(grid)


def compute_histogram_distances(
    baseline: pd.Series, current: pd.Series
) -> tuple[float, float]:
    """Return Jensen-Shannon and Hellinger distances over Doane bins plus an out-of-range bin."""
    samples = [sample.dropna().to_numpy() for sample in (baseline, current)]
    edges = np.histogram_bin_edges(samples[0], "doane")
    counts = [np.histogram(sample, edges)[0] for sample in samples]
    p, q = (
        np.append(c, len(s) - c.sum()) / len(s)
        for c, s in zip(counts, samples, strict=True)
    )
    divergence = (
        sum(s[s > 0] @ np.log2(2 * s[s > 0] / (p + q)[s > 0]) for s in (p, q)) / 2
    )
    return math.sqrt(divergence), math.sqrt(1 - np.sqrt(p * q).sum())


def reconstruction_errors(
    baseline, rows, explained_variance: float = 0.65
) -> np.ndarray:
    baseline = np.asarray(baseline)
    rows = np.asarray(rows)
    mean = baseline.mean(axis=0)
    scale = np.where(np.ptp(baseline, axis=0) > 0, baseline.std(axis=0), 1.0)
    _, sigma, vt = np.linalg.svd((baseline - mean) / scale, full_matrices=False)
    components = vt[
        : np.argmax(np.cumsum(sigma**2) / np.sum(sigma**2) > explained_variance) + 1
    ]
    scaled = (rows - mean) / scale
    return np.linalg.norm(scaled - scaled @ components.T @ components, axis=1)
