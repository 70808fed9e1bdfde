"""Default model candidates for comparison, tuning and training. Settings can override them."""

from tipforge.ml.regressors import Candidate

SEED = 42

_FOREST_PARAMS = {
    "n_estimators": 200,
    "max_depth": 16,
    "min_samples_leaf": 8,
    "max_features": "sqrt",
    "random_state": SEED,
}
_FOREST_SPACE = {
    "n_estimators": {"type": "int", "low": 200, "high": 500, "step": 50},
    "max_depth": {"type": "categorical", "choices": [10, 14, 18, 22]},
    "min_samples_leaf": {"type": "int", "low": 4, "high": 20},
    "max_features": {"type": "categorical", "choices": ["sqrt", 0.5, 0.8]},
}
_BOOSTING_PARAMS = {
    "max_iter": 200,
    "learning_rate": 0.08,
    "max_leaf_nodes": 31,
    "min_samples_leaf": 30,
    "l2_regularization": 0.0,
    "random_state": SEED,
}
_BOOSTING_SPACE = {
    "max_iter": {"type": "int", "low": 200, "high": 500, "step": 50},
    "learning_rate": {"type": "float", "low": 0.01, "high": 0.15},
    "max_leaf_nodes": {"type": "categorical", "choices": [15, 31, 63]},
    "min_samples_leaf": {"type": "int", "low": 15, "high": 80},
    "l2_regularization": {"type": "float", "low": 0.0, "high": 1.0},
}

# Candidates for model selection, with their hyperparameter search spaces.
SELECTION_CANDIDATES = {
    "dummy": Candidate("dummy", {"strategy": "mean"}, eligible=False),
    "linear_regression": Candidate("linear_regression", {"fit_intercept": True}),
    "random_forest": Candidate(
        "random_forest", _FOREST_PARAMS, search_space=_FOREST_SPACE
    ),
    "extra_trees": Candidate("extra_trees", _FOREST_PARAMS, search_space=_FOREST_SPACE),
    "hist_gradient_boosting": Candidate(
        "hist_gradient_boosting", _BOOSTING_PARAMS, search_space=_BOOSTING_SPACE
    ),
}

# Used when model selection is disabled. Tips are noisy, so deeper trees overfit: on 83,000 training
# trips, validation MAE is 1.2198, 1.2181, 1.2185 and 1.2209 at depths 6, 8, 10 and unlimited.
DEFAULT_FOREST = Candidate(
    "random_forest",
    {"n_estimators": 100, "max_depth": 8, "min_samples_leaf": 20, "random_state": SEED},
)

# Parameters of the forest that is refitted at each step of recursive feature elimination.
ELIMINATION_FOREST_PARAMS = {"n_estimators": 50, "max_depth": 8, "random_state": SEED}

# Baselines compared at the start of a study: a constant, a linear and a tree-based model.
BASELINES = {
    "dummy_median": Candidate("dummy", {"strategy": "median"}),
    "ridge_regression": Candidate("ridge", {"alpha": 1.0}),
    "random_forest_regressor": Candidate(
        "random_forest",
        {
            "n_estimators": 80,
            "max_depth": 12,
            "min_samples_leaf": 20,
            "random_state": SEED,
        },
    ),
}

# Search space for tuning the baseline random forest.
TUNED_FOREST = Candidate(
    "random_forest",
    {"random_state": SEED},
    search_space={
        "n_estimators": {"type": "int", "low": 40, "high": 120, "step": 40},
        "max_depth": {"type": "int", "low": 4, "high": 16},
        "min_samples_leaf": {"type": "int", "low": 5, "high": 50},
        "max_features": {"type": "categorical", "choices": ["sqrt", "log2", 1.0]},
    },
)
