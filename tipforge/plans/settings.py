"""Job configuration and its defaults."""

import dataclasses
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

import yaml

from tipforge.drift.monitor import DriftSettings
from tipforge.ml.regressors import Candidate
from tipforge.ml.search import SearchSettings
from tipforge.operators.cleaning import CleaningBounds
from tipforge.operators.ingest import DEFAULT_YEARS, DatasetYears
from tipforge.operators.splits import SplitDates
from tipforge.plans.candidates import (
    BASELINES,
    DEFAULT_FOREST,
    ELIMINATION_FOREST_PARAMS,
    SEED,
    SELECTION_CANDIDATES,
    TUNED_FOREST,
)
from tipforge.schema import DROPOFF, LABEL, PICKUP, TRIP_ID

# Metadata columns, and columns only known after the tip is paid, which would leak the label.
NON_INPUT_COLUMNS = (
    "vendorid",
    PICKUP,
    DROPOFF,
    "store_and_fwd_flag",
    "payment_type",
    "total_amount",
    "source_partition",
    TRIP_ID,
)


@dataclass(frozen=True)
class FeatureTableSettings:
    """Feature table settings.

    ``enabled`` publishes the clean trips; ``use_for_training`` makes the train/test split read from
    the table. The feature store is in the workspace unless ``folder`` points to a shared one.
    """

    enabled: bool = False
    use_for_training: bool = False
    folder: str | None = None
    name: str = "trip_features"
    version: int = 2
    study_version: int = 1
    description: str = "Clean card trips of the modelling years, with derived features."
    key: Sequence[str] = (TRIP_ID,)
    event_time: str = PICKUP
    overwrite: bool = True
    statistics: bool = True
    histograms: bool = True
    correlations: bool = True


@dataclass(frozen=True)
class FeatureSelectionSettings:
    """When ``enabled``, features are eliminated until ``keep`` remain (half by default)."""

    enabled: bool = False
    keep: int | None = None
    forest: Mapping[str, Any] = field(default_factory=ELIMINATION_FOREST_PARAMS.copy)


@dataclass(frozen=True)
class ModelSelectionSettings:
    """When ``enabled``, the best candidate or search trial is trained; otherwise ``default``."""

    enabled: bool = False
    metric: str = "mae"
    candidates: Mapping[str, Candidate] = field(
        default_factory=SELECTION_CANDIDATES.copy
    )
    search: SearchSettings = SearchSettings()
    default: Candidate = field(default_factory=lambda: DEFAULT_FOREST)


@dataclass(frozen=True)
class ExplanationSettings:
    """SHAP sampling settings. A size of None uses the full validation or training set."""

    sample_size: int | None = None
    background_sample_size: int | None = None
    random_state: int = SEED


@dataclass(frozen=True)
class ExperimentSettings:
    """Settings for the baseline comparison and hyperparameter tuning.

    The best tuned model is registered as ``model_name``. The test set is scored with the top
    ``scored_runs`` runs on the leaderboard.
    """

    baselines: Mapping[str, Candidate] = field(default_factory=BASELINES.copy)
    tuned: Candidate = field(default_factory=lambda: TUNED_FOREST)
    search: SearchSettings = SearchSettings(n_trials=8)
    model_name: str = "tip_regressor"
    scored_runs: int = 2


@dataclass(frozen=True)
class StreamSettings:
    """Streaming settings.

    ``remember_repeats_for`` is the deduplication window, such as ``90 days``; if unset, the state
    never expires. ``max_batch_bytes`` splits a backlog of files into several micro-batches.
    """

    remember_repeats_for: str | None = None
    max_batch_bytes: int | None = None
    state_partitions: int | None = None


@dataclass(frozen=True)
class Settings:
    """Top-level settings for all jobs.

    ``quality_suite_file`` defines checks to run in addition to the standard ones.
    ``blocking_checks`` maps expectation types to the columns whose failed standard checks
    quarantine a file in a gated load. The run log and model registry are stored in the workspace
    unless ``tracking_folder`` is set. ``keep_versions`` is the number of versions retained by a
    process that repeatedly overwrites an output, such as a stream.
    """

    raw_folder: str | None = None
    zone_file: str | None = None
    quality_suite_file: str | None = None
    blocking_checks: Mapping[str, Sequence[str]] = field(default_factory=dict)
    tracking_folder: str | None = None
    keep_versions: int | None = 10
    years: DatasetYears = field(default_factory=lambda: dict(DEFAULT_YEARS))
    label: str = LABEL
    non_inputs: Sequence[str] = NON_INPUT_COLUMNS
    cleaning: CleaningBounds = CleaningBounds()
    splits: SplitDates = SplitDates()
    feature_table: FeatureTableSettings = FeatureTableSettings()
    feature_selection: FeatureSelectionSettings = field(
        default_factory=FeatureSelectionSettings
    )
    model_selection: ModelSelectionSettings = field(
        default_factory=ModelSelectionSettings
    )
    explanation: ExplanationSettings = ExplanationSettings()
    experiments: ExperimentSettings = field(default_factory=ExperimentSettings)
    drift: DriftSettings = DriftSettings()
    streams: StreamSettings = StreamSettings()

    def required(self, name: str) -> str:
        """Return a required path setting, raising ``ValueError`` if it is not set."""
        path = getattr(self, name)
        if not path:
            raise ValueError(f"This job needs the setting '{name}'.")
        return str(path).rstrip("/")

    def updated(self, **overrides: Any) -> "Settings":
        """Return a copy with overrides applied. Sections passed as mappings are merged by key."""
        return _apply_overrides(self, overrides)

    @classmethod
    def from_file(cls, path: str | Path) -> "Settings":
        """Load settings from a YAML or JSON file, using defaults for any missing keys."""
        return _apply_overrides(
            cls(), yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
        )


def _apply_overrides(section: Any, overrides: Mapping[str, Any]) -> Any:
    field_types = {f.name: f.type for f in dataclasses.fields(section)}
    unknown_keys = sorted(set(overrides) - set(field_types))
    if unknown_keys:
        raise ValueError(
            f"Unknown settings {unknown_keys}; this section has {list(field_types)}."
        )

    def convert_value(name: str, value: Any) -> Any:
        if field_types[name] is Candidate:
            return _to_candidate(value)
        if field_types[name] == Mapping[str, Candidate]:
            return {key: _to_candidate(entry) for key, entry in value.items()}
        if dataclasses.is_dataclass(field_types[name]) and isinstance(value, Mapping):
            return _apply_overrides(getattr(section, name), value)
        return value

    return dataclasses.replace(
        section, **{key: convert_value(key, v) for key, v in overrides.items()}
    )


def _to_candidate(entry: Candidate | Mapping[str, Any]) -> Candidate:
    return entry if isinstance(entry, Candidate) else Candidate.from_settings(entry)
