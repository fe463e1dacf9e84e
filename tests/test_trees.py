"""Test batched gradient boosting against a recursive reference implementation."""

import numpy as np
import pytest

from ledgercast.models.trees import (
    NO_SPLIT,
    BoostingParams,
    fit_ensembles,
    sum_tree_predictions,
)

NO_SUBSAMPLING_CONFIG = BoostingParams(
    trees=12, row_share=1, feature_share=1, learning_rate=0.3
)


def table(seed: int, num_rows: int, weighted: bool = False) -> np.ndarray:
    rng = np.random.default_rng(seed)
    features = np.column_stack(
        [rng.normal(size=(num_rows, 2)), rng.integers(0, 3, (num_rows, 2))]
    )
    target = 50 * np.sign(features[:, 0]) * (features[:, 2] > 0) + rng.normal(
        100, 3, num_rows
    )
    weight = rng.integers(1, 5, num_rows) if weighted else np.ones(num_rows)
    return np.column_stack([weight, features.astype(np.float32), target])


def predict(model, rows: np.ndarray) -> np.ndarray:
    return model.base_score + sum_tree_predictions(model[1:4], rows[:, 1:-1])


def brute_force_tree_predictions(
    features: np.ndarray, residual: np.ndarray, depth: int
) -> np.ndarray:
    """Fit one tree to the residuals by exhaustive split search and return its predictions."""

    def score(mask: np.ndarray) -> float:
        return residual[mask].sum() ** 2 / (mask.sum() + 1)

    split_masks = [
        values < threshold for values in features.T for threshold in np.unique(values)
    ]
    left_mask = max(split_masks, key=lambda mask: score(mask) + score(~mask))
    if depth == 0 or not left_mask.any():
        return np.full(len(residual), residual.sum() / (len(residual) + 1))
    predictions = np.zeros(len(residual))
    for mask in (left_mask, ~left_mask):
        predictions[mask] = brute_force_tree_predictions(
            features[mask], residual[mask], depth - 1
        )
    return predictions


@pytest.mark.parametrize("weighted", [False, True])
def test_batched_fit_matches_exhaustive_split_search(weighted):
    datasets = [
        table(seed, rows, weighted) for seed, rows in enumerate([40, 9, 1, 25, 2])
    ]
    for model, rows in zip(fit_ensembles(datasets, NO_SUBSAMPLING_CONFIG), datasets):
        rows = np.repeat(rows, rows[:, 0].astype(int), axis=0)
        fitted = np.full(len(rows), rows[:, -1].mean())
        for _ in range(NO_SUBSAMPLING_CONFIG.trees):
            fitted += (
                NO_SUBSAMPLING_CONFIG.learning_rate
                * brute_force_tree_predictions(rows[:, 1:-1], rows[:, -1] - fitted, 4)
            )
        assert predict(model, rows) == pytest.approx(fitted, abs=1e-4)


def test_model_is_independent_of_other_datasets_in_batch():
    rows = table(1, 20)
    params = BoostingParams(trees=30)
    (standalone_model,) = fit_ensembles([rows], params)
    for other_datasets in ([table(2, 9)], [table(3, 70), table(4, 9000)]):
        batched_model = fit_ensembles([*other_datasets, rows], params)[-1]
        assert all(
            np.array_equal(a, b) for a, b in zip(standalone_model, batched_model)
        )


def test_learns_interaction_and_assigns_importance_to_its_features():
    (model,) = fit_ensembles([table(5, 600)], BoostingParams())
    holdout = table(6, 600)
    assert np.median(np.abs(predict(model, holdout) - holdout[:, -1])) < 3
    assert (
        model.importances.sum() == pytest.approx(1)
        and model.importances[[0, 2]].sum() > 0.8
    )


@pytest.mark.parametrize("rows", [1, 2, 30])
def test_constant_target_is_predicted_exactly_without_splits(rows):
    dataset = table(7, rows)
    dataset[:, -1] = 0.1
    (model,) = fit_ensembles([dataset], BoostingParams())
    assert (model.split_features == NO_SPLIT).all() and not model.importances.any()
    assert (predict(model, table(8, 5)) == 0.1).all()


def test_seed_determines_subsampling():
    rows = table(9, 30)
    model, same_seed_model, other_seed_model = (
        fit_ensembles([rows], BoostingParams(trees=5, seed=seed))[0]
        for seed in (1, 1, 2)
    )
    assert np.array_equal(model.leaf_values, same_seed_model.leaf_values)
    assert not np.array_equal(model.leaf_values, other_seed_model.leaf_values)


@pytest.mark.parametrize("wrong", [{"trees": 0}, {"row_share": 1.5}, {"l2_penalty": 0}])
def test_rejects_invalid_hyperparameters(wrong):
    with pytest.raises(ValueError):
        BoostingParams(**wrong)
