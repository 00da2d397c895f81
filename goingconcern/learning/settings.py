"""Training settings and named presets."""

import math
import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import count, product
from typing import Any

from goingconcern.learning.families import Candidate, remaining_families
from goingconcern.learning.split import TRAIN, VALIDATION

_WIDER_SEARCH = {"trees": (20,), "max_depths": (3, 4), "step_sizes": (0.3,)}

# Maps each name accepted by the ``presets`` hyperparameter to the settings it overrides.
PRESETS: dict[str, dict[str, Any]] = {
    "best_quality": {**_WIDER_SEARCH, "auto_stack": True},
    "high_quality": _WIDER_SEARCH,
    "good_quality": {},
    "medium_quality": {"trees": (6,), "step_sizes": (0.5,)},
    "optimize_for_deployment": {"keep_only_default": True},
    "interpretable": {
        "excluded_model_types": ("boosted_trees", "random_forest", "neural_net")
    },
    "ignore_text": {},  # No-op: there are no text features.
}

# Hyperparameters that support only one value.
_FIXED_SETTINGS = {"eval_metric": "F1", "problem_type": "BinaryClassification"}


@dataclass(frozen=True)
class TrainingSettings:
    """Model search configuration. The defaults fit a single boosted tree model.

    Attributes:
        excluded_model_types: Model families or model types to skip.
        trees, max_depths, step_sizes: The hyperparameter grid for boosted trees.
        time_limit: Search time limit in seconds, including preprocessing and validation. On
            timeout, only completed candidates are used. Unlimited by default.
        open_ended: After the grid, run a random search over larger boosted models until timeout.
        auto_stack: Bag every candidate over ``folds`` and fit a meta-model on the bags.
        save_bag_folds: Keep the per-fold models. If false, only a refitted model can be saved.
        refit_full: Refit the best candidate on the combined training and validation splits.
        set_best_to_refit_full: Make the refitted model the default for scoring.
        keep_only_default: Save only the default model.
        threshold_split: The split used to tune each model's threshold for F1. With 'train',
            threshold tuning does not bias the reported validation metrics.
    """

    excluded_model_types: Sequence[str] = ("random_forest", "logistic", "neural_net")
    trees: Sequence[int] = (Candidate.trees,)
    max_depths: Sequence[int] = (Candidate.max_depth,)
    step_sizes: Sequence[float] = (Candidate.step_size,)
    time_limit: float = math.inf
    open_ended: bool = False
    auto_stack: bool = False
    folds: int = 3
    save_bag_folds: bool = True
    refit_full: bool = False
    set_best_to_refit_full: bool = False
    keep_only_default: bool = False
    threshold_split: str = TRAIN
    validation_share: float = 0.2
    seed: int = 0

    def __post_init__(self):
        if self.set_best_to_refit_full and not self.refit_full:
            raise ValueError("set_best_to_refit_full needs refit_full")
        if (
            self.auto_stack
            and not self.save_bag_folds
            and not self.set_best_to_refit_full
        ):
            raise ValueError(
                "Without save_bag_folds, set_best_to_refit_full must name the default"
            )
        if self.open_ended and (math.isinf(self.time_limit) or self.auto_stack):
            raise ValueError(
                "open_ended needs a time_limit, and can't be used with auto_stack"
            )
        if self.threshold_split not in (TRAIN, VALIDATION):
            raise ValueError(f"threshold_split must be {TRAIN!r} or {VALIDATION!r}")
        if self.folds < 2:
            raise ValueError("There must be at least two folds")
        if not 0 < self.validation_share < 1:
            raise ValueError("validation_share must lie between 0 and 1")
        if not (self.trees and self.max_depths and self.step_sizes):
            raise ValueError(
                "trees, max_depths and step_sizes each need at least one value"
            )

    @classmethod
    def from_presets(cls, presets: Iterable[str]) -> "TrainingSettings":
        """Apply presets to the default settings. At most one quality preset is allowed."""
        presets = list(presets)
        if unknown := [name for name in presets if name not in PRESETS]:
            raise ValueError(f"Unknown presets {unknown}; choose from {list(PRESETS)}")
        if sum(name.endswith("_quality") for name in set(presets)) > 1:
            raise ValueError(f"Use only one quality preset, not {presets}")
        return cls(
            **{key: value for name in presets for key, value in PRESETS[name].items()}
        )

    @classmethod
    def from_hyperparameters(
        cls, hyperparameters: Mapping[str, str]
    ) -> "TrainingSettings":
        """Parse string settings (lists are comma-separated). Explicit values override presets."""
        params = dict(hyperparameters)
        for key, required_value in _FIXED_SETTINGS.items():
            if params.pop(key, required_value).lower() != required_value.lower():
                raise ValueError(f"{key} must be {required_value}")
        settings = cls.from_presets(_parse_list(params.pop("presets", "")))
        defaults = vars(cls())
        if unknown := [key for key in params if key not in defaults]:
            raise ValueError(
                f"Unknown hyperparameters {unknown}; choose from {list(defaults)}"
            )
        return replace(
            settings,
            **{k: _parse_value(text, defaults[k]) for k, text in params.items()},
        )

    @property
    def saves_only_default(self) -> bool:
        """Whether non-default models are dropped before saving."""
        return self.keep_only_default or (self.auto_stack and not self.save_bag_folds)

    def candidates(self) -> Iterator[Candidate]:
        """Yield candidates, smallest boosted tree models first. Unbounded if ``open_ended``."""
        grid = sorted(product(self.trees, self.max_depths, self.step_sizes))
        families = remaining_families(self.excluded_model_types)
        for family in families:
            for params in grid if family == "boosted_trees" else [()]:
                yield Candidate(family, *params, seed=self.seed)
        if self.open_ended and "boosted_trees" in families:
            rng = random.Random(self.seed)
            for num_trees in count(max(self.trees) + 1):
                depth = rng.randint(2, min(3 + num_trees // 10, 6))
                # Larger ensembles perform best with a smaller step size.
                step_size = round(
                    min(rng.uniform(0.5, 2.5) / math.sqrt(num_trees), 1), 3
                )
                yield Candidate("boosted_trees", num_trees, depth, step_size, self.seed)


def _parse_list(text: str) -> list[str]:
    return [item.strip() for item in text.split(",") if item.strip()]


def _parse_value(text: str, default: Any) -> Any:
    """Parse ``text`` into the same type as ``default``."""
    if isinstance(default, tuple):
        return tuple(_parse_value(item, default[0]) for item in _parse_list(text))
    if isinstance(default, bool):
        if text.strip().lower() not in ("true", "false"):
            raise ValueError(f"Expected true or false, not {text!r}")
        return text.strip().lower() == "true"
    return type(default)(text.strip())
