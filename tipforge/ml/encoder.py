"""Imputation, scaling and one-hot encoding, fitted on training data only."""

import dataclasses
import hashlib
import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tipforge.cluster import files
from tipforge.cluster.bounded import collect_bounded
from tipforge.cluster.threads import run_concurrently
from tipforge.functions.sql_text import typed_array_sql, literal, quoted, sanitize_name
from tipforge.operators.columns import get_numeric_columns, require_columns
from tipforge.operators.profiling import describe
from tipforge.schema import MAX_FEATURES

NUMERIC = "numeric"
CATEGORICAL = "categorical"


def get_feature_columns(features: Sequence[str]) -> list[str]:
    """Return the column name for each feature.

    Feature names include data values, which may contain dots or differ only in case. Neither is
    safe in Spark or Parquet column names, so such names are sanitized and given a short hash.
    """
    return [sanitize_name(name) for name in features]


@dataclass(frozen=True)
class InputProfile:
    """Training-set statistics for one input column."""

    name: str
    role: str
    null_count: int = 0
    fill_number: float | None = None
    center: float | None = None
    spread: float | None = None
    fill_text: str | None = None

    @property
    def dropped(self) -> bool:
        """Whether the input has only missing values and therefore produces no feature."""
        return self.fill_number is None and self.fill_text is None


@dataclass(frozen=True)
class Feature:
    """An encoded feature, computed as ``(raw - center) / spread``.

    ``raw`` is the input value, or a 0/1 indicator of whether it equals ``category``.
    ``fill_value`` is imputed as the raw value when the input is missing.
    """

    name: str
    input_name: str
    fill_value: float
    center: float = 0.0
    spread: float = 1.0
    category: str | None = None

    @property
    def column(self) -> str:
        return sanitize_name(self.name)

    def sql(self) -> str:
        source = quoted(self.input_name)
        if self.category is None:
            raw = f"nanvl(double({source}), NULL)"
        else:
            raw = f"double(string({source}) = {literal(self.category)})"
        imputed = f"coalesce({raw}, {literal(self.fill_value)})"
        if (self.center, self.spread) == (0.0, 1.0):
            return imputed
        return f"({imputed} - {literal(self.center)}) / {literal(self.spread)}"


class Encoder(Model):
    """A fitted encoder. It is a single projection, so it needs no shuffle and supports streaming."""

    def __init__(self, features: Sequence[Feature]):
        super().__init__()
        self.features = list(features)
        duplicates = [
            name for name, count in Counter(self.feature_names).items() if count > 1
        ]
        if duplicates:
            raise ValueError(
                f"Different inputs give features of the same name: {duplicates}."
            )

    @classmethod
    def from_profiles(
        cls, profiles: Sequence[InputProfile], categories: Mapping[str, Sequence[str]]
    ) -> "Encoder":
        """Build scaled numeric features, then one-hot indicators (all zeros for unseen values)."""
        numeric_features = [
            Feature(p.name, p.name, p.fill_number, p.center, p.spread)
            for p in profiles
            if p.role == NUMERIC and not p.dropped
        ]
        indicators = [
            Feature(
                f"{p.name}_{value}", p.name, float(value == p.fill_text), category=value
            )
            for p in profiles
            for value in categories.get(p.name, ())
        ]
        return cls(numeric_features + indicators)

    @classmethod
    def from_table(cls, features_df: DataFrame) -> "Encoder":
        """Load an encoder exported with one row per feature. Features are ordered by name."""
        rows = sorted(
            collect_bounded(features_df, "encoded features"),
            key=lambda row: row.feature,
        )
        return cls(
            [
                Feature(
                    row.feature,
                    row.input_name,
                    row.fill_value,
                    row.center,
                    row.spread,
                    row.category if row.is_indicator else None,
                )
                for row in rows
            ]
        )

    @property
    def feature_names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def columns(self) -> list[str]:
        return get_feature_columns(self.feature_names)

    @property
    def inputs(self) -> list[str]:
        return list(dict.fromkeys(feature.input_name for feature in self.features))

    @property
    def digest(self) -> str:
        """A hash that matches for two encoders if and only if they apply the same encoding."""
        return hashlib.sha256(repr(self.features).encode()).hexdigest()

    def restricted_to(self, inputs: Sequence[str]) -> "Encoder":
        """Return an encoder with only the features derived from the given inputs."""
        return Encoder(
            [feature for feature in self.features if feature.input_name in inputs]
        )

    def encode(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the ``keep`` columns, then the features in order. Raises on a missing column."""
        require_columns(df, self.inputs, "encoding")
        feature_exprs = (
            f"{feature.sql()} AS {quoted(feature.column)}" for feature in self.features
        )
        return df.selectExpr(*map(quoted, keep), *feature_exprs)

    def indicator_array(self, input_name: str) -> str:
        """Return SQL that combines an input's encoded one-hot columns into an array."""
        return typed_array_sql(
            quoted(f.column) for f in self.features if f.input_name == input_name
        )

    def fill_category(self, input_name: str) -> str | None:
        """Return the category imputed for missing values of the given input."""
        indicators = (f for f in self.features if f.input_name == input_name)
        return next((f.category for f in indicators if f.fill_value), None)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_columns = set(self.columns)
        return self.encode(
            dataset, [name for name in dataset.columns if name not in output_columns]
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        entries = [dataclasses.asdict(feature) for feature in self.features]
        files.write_json(spark, f"{folder}/encoder.json", entries)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Encoder":
        return cls(
            [
                Feature(**entry)
                for entry in files.read_json(spark, f"{folder}/encoder.json")
            ]
        )


class Preprocessor(Estimator):
    """Fits an ``Encoder`` for the given input columns."""

    def __init__(self, inputs: Sequence[str]):
        super().__init__()
        self.inputs = list(inputs)

    def _fit(self, dataset: DataFrame) -> Encoder:
        numeric, categorical = split_inputs_by_type(dataset, self.inputs)
        profiles, categories = run_concurrently(
            dataset.sparkSession,
            lambda: profile_inputs(dataset, self.inputs),
            lambda: _collect_categories(
                dataset, categorical, MAX_FEATURES - len(numeric)
            ),
        )
        return Encoder.from_profiles(profiles, categories)


def profile_inputs(train_df: DataFrame, inputs: Sequence[str]) -> list[InputProfile]:
    """Infer each input's role from its type, and compute its fill value and scaling parameters.

    Numeric and boolean columns are imputed with the exact median and scaled using post-imputation
    statistics. Other columns are imputed with the mode, with ties broken by the smallest value.
    """
    numeric, categorical = split_inputs_by_type(train_df, inputs)
    numeric_profiles, categorical_profiles = run_concurrently(
        train_df.sparkSession,
        lambda: _profile_numeric_inputs(train_df, numeric),
        lambda: _profile_categorical_inputs(train_df, categorical),
    )
    profiles = {name: InputProfile(name, NUMERIC) for name in numeric}
    profiles |= {name: InputProfile(name, CATEGORICAL) for name in categorical}
    profiles |= {
        profile.name: profile for profile in numeric_profiles + categorical_profiles
    }
    return [profiles[name] for name in inputs]


def split_inputs_by_type(
    train_df: DataFrame, inputs: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split the inputs into numeric and categorical lists based on their column types."""
    require_columns(train_df, inputs, "fitting the encoder")
    numeric = set(get_numeric_columns(train_df))
    return [n for n in inputs if n in numeric], [n for n in inputs if n not in numeric]


def _profile_numeric_inputs(
    train_df: DataFrame, inputs: Sequence[str]
) -> list[InputProfile]:
    if not inputs:
        return []
    return [
        _build_imputed_profile(row)
        for row in collect_bounded(describe(train_df, inputs), "inputs")
    ]


def _build_imputed_profile(stats: Row) -> InputProfile:
    """Derive the post-imputation mean and standard deviation from ``stats``, saving a second scan."""
    name = stats.column_name
    null_count = stats.null_count
    value_count = stats.value_count
    if value_count == 0:
        return InputProfile(name, NUMERIC, null_count)
    center, spread = stats.p50, 1.0
    if stats.min_value < stats.max_value:
        median_offset = stats.p50 - stats.mean_value
        null_fraction = null_count / (null_count + value_count)
        sum_of_squares = (
            value_count - 1
        ) * stats.std_value**2 + value_count * null_fraction * median_offset**2
        center = stats.mean_value + null_fraction * median_offset
        spread = math.sqrt(sum_of_squares / (null_count + value_count)) or 1.0
    return InputProfile(name, NUMERIC, null_count, stats.p50, center, spread)


def _profile_categorical_inputs(
    train_df: DataFrame, inputs: Sequence[str]
) -> list[InputProfile]:
    if not inputs:
        return []
    by_input = _count_categories(train_df, inputs).groupBy("name")
    summary_df = by_input.agg(
        F.expr("sum(if(value IS NULL, count, 0)) AS missing"),
        F.expr("min_by(value, struct(value IS NULL, -count, value)) AS commonest"),
    )
    return [
        InputProfile(row.name, CATEGORICAL, row.missing, fill_text=row.commonest)
        for row in collect_bounded(summary_df, "inputs")
    ]


def _collect_categories(
    train_df: DataFrame, inputs: Sequence[str], max_categories: int
) -> dict[str, list[str]]:
    """Return each input's distinct non-null values in code point order."""
    if not inputs:
        return {}
    non_null_df = _count_categories(train_df, inputs).filter("value IS NOT NULL")
    rows = collect_bounded(non_null_df, "categories to encode", max_categories)
    return {
        name: sorted(row.value for row in rows if row.name == name) for name in inputs
    }


def _count_categories(train_df: DataFrame, inputs: Sequence[str]) -> DataFrame:
    strings_df = train_df.selectExpr(
        *(f"string({name}) AS {name}" for name in map(quoted, inputs))
    )
    return (
        strings_df.unpivot([], None, "name", "value").groupBy("name", "value").count()
    )
