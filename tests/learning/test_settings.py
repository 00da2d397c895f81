import pytest

from goingconcern.learning.families import remaining_families
from goingconcern.learning.settings import TrainingSettings


def test_parses_hyperparameters_from_strings():
    settings = TrainingSettings.from_hyperparameters(
        {
            "presets": "high_quality, optimize_for_deployment",
            "eval_metric": "f1",
            "max_depths": "5, 2",
            "refit_full": "True",
            "time_limit": "90",
        }
    )
    assert (
        settings.keep_only_default and settings.refit_full and settings.time_limit == 90
    )
    assert [(c.trees, c.max_depth) for c in settings.candidates()] == [(20, 2), (20, 5)]


@pytest.mark.parametrize(
    "hyperparameters, complaint",
    [
        ({"presets": "good_quality, best_quality"}, "only one quality preset"),
        ({"presets": "fastest"}, "Unknown presets"),
        ({"depth": "3"}, "Unknown hyperparameters"),
        ({"eval_metric": "accuracy"}, "must be F1"),
        ({"refit_full": "yes"}, "true or false"),
        ({"set_best_to_refit_full": "true"}, "needs refit_full"),
        ({"auto_stack": "true", "save_bag_folds": "false"}, "Without save_bag_folds"),
        ({"open_ended": "true"}, "needs a time_limit"),
        ({"folds": "1"}, "two folds"),
        ({"validation_share": "20"}, "between 0 and 1"),
        ({"trees": ""}, "at least one value"),
    ],
)
def test_rejects_invalid_settings(hyperparameters, complaint):
    with pytest.raises(ValueError, match=complaint):
        TrainingSettings.from_hyperparameters(hyperparameters)


def test_similar_step_sizes_produce_distinct_candidate_names():
    assert (
        len({c.name for c in TrainingSettings(step_sizes=(0.011, 0.012)).candidates()})
        == 2
    )


def test_family_is_retained_unless_all_its_model_types_are_excluded():
    assert remaining_families(["GBM", "cat", " RF", "XT", "logistic"]) == [
        "boosted_trees",
        "neural_net",
    ]


def test_unknown_exclusions_are_ignored_with_a_warning():
    with pytest.warns(UserWarning, match="KNN"):
        assert len(remaining_families(["KNN"])) == 4


def test_excluding_every_family_is_an_error():
    with pytest.raises(ValueError, match="leaves none"):
        remaining_families(["boosted_trees", "random_forest", "LR", "neural_net"])
