"""Tests for the training and SHAP computations, checked against brute-force references."""

import itertools
import math
import random
from dataclasses import replace

import numpy as np
import pytest
from gridcast.models.arrays import from_planes, to_planes
from gridcast.models.boosting import (
    BinnedBlock,
    TreeGrower,
    BoostingProgress,
    InitialState,
)
from gridcast.models.counting import BinnedColumns
from gridcast.models.settings import DEFAULT_GRID, BoostSettings, RandomSearch
from gridcast.models.shapley import shapley_values
from gridcast.models.training import _iter_block_batches
from gridcast.models.trees import MISSING_BIN, Booster, encode, predict_all

NO_SAMPLING_SETTINGS = BoostSettings(row_sampling=1, column_sampling=1)


def sample(n_rows=300, seed=0):
    rng = np.random.default_rng(seed)
    values = rng.normal(size=(n_rows, 4))
    labels = (
        5 * values[:, 0] + 3 * values[:, 1] * values[:, 2] + rng.normal(size=n_rows)
    )
    values[rng.random(values.shape) < 0.15] = np.nan
    return values, labels


def boost(values, labels, settings, held_out=None):
    held_out = np.zeros(len(values), bool) if held_out is None else held_out
    labels = labels.reshape(len(values), -1)
    row_hash = np.random.default_rng(9).integers(-(2**63), 2**63, len(values))
    state = InitialState.from_rows(values[~held_out], labels[~held_out], settings.bins)
    return BoostingProgress(settings, state).finish_on(
        BinnedBlock.of(state, values, labels, row_hash, held_out)
    )


def fit_brute_force_tree(codes, residual, settings, depth):
    """Fit a greedy tree by exhaustive split search and return its prediction for each row."""

    def soft_threshold_sum(leaf):
        return np.sign(leaf.sum()) * max(abs(leaf.sum()) - settings.l1_penalty, 0)

    def leaf_score(leaf):
        return soft_threshold_sum(leaf) ** 2 / (len(leaf) + settings.l2_penalty)

    best_mask, best_score = None, leaf_score(residual)
    thresholds = range(1, settings.bins + 1)
    for code, threshold, missing_right in itertools.product(
        codes, thresholds, (False, True)
    ):
        right = np.where(code == MISSING_BIN, missing_right, code > threshold)
        if depth and min(right.sum(), (~right).sum()) >= settings.min_leaf_rows:
            score = leaf_score(residual[right]) + leaf_score(residual[~right])
            if score > best_score:
                best_mask, best_score = right, score
    output = np.full(
        len(residual),
        soft_threshold_sum(residual) / (len(residual) + settings.l2_penalty),
    )
    for mask in () if best_mask is None else (best_mask, ~best_mask):
        output[mask] = fit_brute_force_tree(
            codes[:, mask], residual[mask], settings, depth - 1
        )
    return output


@pytest.mark.parametrize(
    "changed",
    [
        {},
        {"bins": 5},
        {"l1_penalty": 4, "l2_penalty": 3},
        {"min_leaf_rows": 25, "l2_penalty": 0},
    ],
)
def test_trees_match_brute_force_search(changed):
    values, labels = sample()
    settings = replace(
        NO_SAMPLING_SETTINGS, n_trees=3, max_depth=3, learning_rate=0.5, overlap=False
    )
    settings = replace(settings, **changed)
    (fitted,) = boost(values, labels, settings)
    codes = encode(values, fitted.booster.edges)
    expected = np.full(len(labels), labels.mean())
    for _ in range(settings.n_trees):
        expected += 0.5 * fit_brute_force_tree(
            codes, labels - expected, settings, settings.max_depth
        )
    np.testing.assert_allclose(fitted.booster.predict(values), expected, atol=1e-3)
    assert fitted.fit_mse[-1] == pytest.approx(
        np.mean((labels - expected) ** 2), rel=1e-3
    )


def test_overlapping_trees_reduce_loss_monotonically_and_match_sequential_accuracy():
    values, labels = sample(3000)
    held_out = np.arange(3000) >= 2000
    overlapped, sequential = (
        boost(values, labels, replace(NO_SAMPLING_SETTINGS, overlap=overlap), held_out)[
            0
        ]
        for overlap in (True, False)
    )
    assert (np.diff(overlapped.fit_mse) < 0).all()
    assert overlapped.valid_mae[-1] < 1.05 * sequential.valid_mae[-1]


def test_unsplittable_nodes_are_not_searched_again():
    values, labels = sample(12)
    settings = replace(
        NO_SAMPLING_SETTINGS, max_depth=8, min_leaf_rows=2, overlap=False
    )
    state = InitialState.from_rows(values, labels[:, None], settings.bins)
    block = BinnedBlock.of(
        state, values, labels[:, None], np.arange(12), np.zeros(12, bool)
    )
    grower = TreeGrower(settings, state, 0)
    searched_nodes = []
    while not grower.is_finished:
        searched_nodes += grower.nodes.tolist()
        splits = grower.best_splits(block.histogram(grower))
        np.testing.assert_array_equal(grower.search(block.running_sums(grower)), splits)
        grower.split(splits)
    assert len(searched_nodes) == len(set(searched_nodes)) > 1
    assert grower.trees.rows.take(searched_nodes).min() >= 4


def test_large_blocks_build_exact_histograms_with_two_features_per_pass(monkeypatch):
    values, label = sample(20_000)
    labels = np.column_stack([label, np.where(values[:, 3] > -1, -label, np.nan)])
    settings = BoostSettings(row_sampling=1, column_sampling=0.75, max_depth=8, bins=8)
    state = InitialState.from_rows(values, labels, settings.bins)
    block = BinnedBlock.of(
        state, values, labels, np.arange(20_000), np.zeros(20_000, bool)
    )
    grower = TreeGrower(settings, state, 0)
    bincount = np.bincount
    input_sizes = []
    monkeypatch.setattr(
        np,
        "bincount",
        lambda *args: input_sizes.append(len(args[0])) or bincount(*args),
    )
    while not grower.is_finished:
        histogram = block.histogram(grower)
        roots = grower.trees.roots[:, None].repeat(20_000, 1)
        node_ids = grower.trees.descend(block.codes, grower.level, roots)
        gradient = np.rint(block.residual / state.unit[:, None])
        for position, node in enumerate(grower.nodes):
            indices = np.nonzero((node_ids == node) & ~np.isnan(gradient))
            codes = block.codes[grower.features][:, indices[1]]
            expected = [
                [bincount(code, weights, 9) for code in codes]
                for weights in (gradient[indices], None)
            ]
            np.testing.assert_array_equal(histogram[:, :, position], expected)
        grower.split(grower.best_splits(histogram))
    assert sum(input_sizes) == 2 * labels.size * settings.max_depth


@pytest.mark.parametrize(("row_sampling", "depth"), [(1, 3), (0.8, 5), (0.9, 7)])
def test_overlapping_trees_share_aggregation_without_changing_histograms(
    monkeypatch, row_sampling, depth
):
    values, label = sample(100_000)
    values = np.column_stack([values, values[:, :3].round() + values[:, 1:]])
    labels = np.column_stack(
        [label, np.where(values[:, 3] > -1, -label, np.nan), label * np.nan]
    )
    settings = BoostSettings(row_sampling=row_sampling, max_depth=depth)
    state = InitialState.from_rows(values, labels, settings.bins)
    held_out = np.arange(100_000) % 9 == 0
    row_hash = np.random.default_rng(9).integers(-(2**63), 2**63, len(values))
    block = BinnedBlock.of(state, values, labels, row_hash, held_out)
    progress = BoostingProgress(settings, state)
    original_sums = BinnedColumns.sums
    input_sizes = []

    def spy_sums(columns, slots, weights, n_slots):
        input_sizes.append(len(columns.codes) * weights.size)
        return original_sums(columns, slots, weights, n_slots)

    monkeypatch.setattr(BinnedColumns, "sums", spy_sums)
    for _ in range(depth + 1):
        input_sizes.clear()
        growers = progress.next_pass()
        histograms, shared_cost = block.histograms(growers), sum(input_sizes)
        for grower, histogram in zip(growers, histograms, strict=True):
            np.testing.assert_array_equal(histogram, block.histogram(grower))
        if trees := progress.split(
            [g.best_splits(hist) for g, hist in zip(growers, histograms)]
        ):
            block.residual -= trees.predict(block.codes)
    assert shared_cost < 0.7 * (sum(input_sizes) - shared_cost)


def test_block_batches_are_bounded_and_preserve_all_training_rows():
    def make_record(block_id):
        rows = np.arange(30_000) + 30_000 * block_id
        arrays = {
            "codes": rows[None].astype(np.uint8),
            "row_hash": rows,
            "held_out": rows % 3 == 0,
        }
        return (0, 4, block_id), arrays, {7: rows[None] / 2}

    batches = [
        BinnedBlock.to_fit(blocks[7])
        for _, blocks in _iter_block_batches(map(make_record, range(16)))
    ]
    assert [len(block.row_hash) for block in batches] == [140_000, 140_000, 40_000]
    combined = BinnedBlock.to_fit(batches)
    np.testing.assert_array_equal(
        combined.row_hash, np.flatnonzero(np.arange(480_000) % 3)
    )
    np.testing.assert_array_equal(combined.residual[0], combined.row_hash / 2)


def make_wide_block(n_rows, settings):
    values, label = sample(n_rows)
    values = np.column_stack([values, values[:, :3].round() + values[:, 1:]])
    labels = np.column_stack([label, np.where(values[:, 3] > -1, -label, np.nan)])
    state = InitialState.from_rows(values, labels, settings.bins)
    held_out = np.arange(n_rows) % 50 == 0
    row_hash = np.random.default_rng(9).integers(-(2**63), 2**63, n_rows)
    return BinnedBlock.of(state, values, labels, row_hash, held_out), BoostingProgress(
        settings, state
    )


@pytest.mark.parametrize("row_sampling", [0.5, 0.7])
def test_subsampled_trees_share_aggregation_for_top_levels(monkeypatch, row_sampling):
    block, progress = make_wide_block(
        30_000, BoostSettings(row_sampling=row_sampling, max_depth=3)
    )
    original_sums = BinnedColumns.sums
    input_sizes = []
    monkeypatch.setattr(
        BinnedColumns,
        "sums",
        lambda *args: input_sizes.append(args[2].size) or original_sums(*args),
    )
    for _ in range(5):
        input_sizes.clear()
        growers = progress.next_pass()
        histograms = block.histograms(growers)
        assert len(growers) < 3 or sum(input_sizes) == block.residual.size
        for grower, histogram in zip(growers, histograms, strict=True):
            np.testing.assert_array_equal(histogram, block.histogram(grower))
        if trees := progress.split(
            [g.best_splits(hist) for g, hist in zip(growers, histograms)]
        ):
            block.residual -= trees.predict(block.codes)


@pytest.mark.parametrize("kind", [np.int32, np.int64])
def test_byte_planes_round_trip_with_minimal_width(kind):
    for n_bytes in range(1, 1 + np.dtype(kind).itemsize):
        limit = 2 ** (8 * n_bytes - 1)
        numbers = np.array([[-limit, -1, 0], [1, 77, limit - 1]], kind)
        assert to_planes(numbers).shape == (n_bytes, 2, 3)
        np.testing.assert_array_equal(from_planes(to_planes(numbers)), numbers)
    assert from_planes(to_planes(np.zeros((2, 0, 3), kind))).shape == (2, 0, 3)


@pytest.mark.parametrize("n_rows", [300, 40_000])
def test_histograms_skip_early_stopped_labels(n_rows):
    values, label = sample(n_rows)
    held_out = np.arange(n_rows) % 3 == 0
    settings = replace(NO_SAMPLING_SETTINGS, n_trees=12, patience=2)
    labels = np.column_stack([np.where(held_out, -label, label), label])
    state = InitialState.from_rows(values[~held_out], labels[~held_out], settings.bins)
    block = BinnedBlock.of(state, values, labels, np.arange(n_rows), held_out)
    progress = BoostingProgress(settings, state)
    while not progress.is_finished:
        growers = progress.next_pass()
        active_labels = {
            node // grower.trees.width for grower in growers for node in grower.nodes
        }
        assert active_labels == ({0, 1} if len(progress.errors) < 3 else {1})
        if trees := progress.split(
            list(map(TreeGrower.best_splits, growers, block.histograms(growers)))
        ):
            block.residual -= trees.predict(block.codes)
            progress.errors.append(block.errors())
    for target, fitted in zip(labels.T, progress.results()):
        (standalone,) = boost(values, target, settings, held_out)
        np.testing.assert_allclose(fitted.valid_mae, standalone.valid_mae, rtol=1e-12)


def test_joint_training_matches_standalone_training():
    values, labels = sample()
    other_labels = np.where(values[:, 3] > 0, 1e6 * values[:, 3], np.nan)
    settings = BoostSettings(n_trees=10, l1_penalty=0.5)
    standalone = boost(values, labels, settings)[0].booster
    joint = boost(values, np.column_stack([other_labels, labels]), settings)[1].booster
    np.testing.assert_array_equal(standalone.predict(values), joint.predict(values))


def test_sampling_uses_configured_fractions():
    values, labels = sample(2000)
    settings = BoostSettings(n_trees=30, row_sampling=0.6, column_sampling=0.5)
    trees = boost(values, labels, settings)[0].booster.trees
    assert trees.rows[:, 0] == pytest.approx(1200, rel=0.07)
    used_features = [
        frozenset(features[gain > 0])
        for features, gain in zip(trees.feature, trees.gain)
    ]
    assert max(map(len, used_features)) == 2 and len(set(used_features)) > 3


@pytest.mark.parametrize("label", [0.0, -7.3, 1e12])
def test_constant_labels_produce_no_splits(label):
    values, _ = sample(50)
    booster = boost(values, np.full(50, label), BoostSettings(n_trees=3))[0].booster
    assert booster.predict(values) == pytest.approx(label)
    assert not booster.gain_by_feature().any()


def test_training_requires_at_least_one_labelled_row():
    single_row_fit, empty_fit = boost(
        np.full((1, 2), np.nan), np.array([4.0, np.nan]), BoostSettings(n_trees=5)
    )
    assert single_row_fit.booster.predict(np.array([[1.0, np.nan]])) == pytest.approx(4)
    assert (empty_fit.n_rows, empty_fit.booster) == (0, None)


def test_early_stopping_truncates_curve_and_keeps_best_iteration():
    values, labels = sample()
    held_out = np.arange(300) >= 200
    (fitted,) = boost(
        values, labels, BoostSettings(learning_rate=0.5, patience=4), held_out
    )
    best_iteration = int(np.argmin(fitted.valid_mae))
    assert len(fitted.valid_mae) == len(fitted.fit_mse) == best_iteration + 1 + 4
    mae = np.abs(fitted.booster.predict(values[held_out]) - labels[held_out]).mean()
    assert mae == pytest.approx(fitted.valid_mae[best_iteration])


def test_booster_serialisation_round_trip():
    values, labels = sample()
    booster = boost(values, labels, BoostSettings(n_trees=5))[0].booster
    restored = Booster.from_bytes(booster.to_bytes())
    np.testing.assert_array_equal(restored.predict(values), booster.predict(values))


def test_models_with_same_bin_edges_encode_rows_once(monkeypatch):
    values, labels = sample()
    settings = [
        BoostSettings(n_trees=2),
        BoostSettings(n_trees=3),
        BoostSettings(2, bins=4),
    ]
    boosters = [boost(values, labels, config)[0].booster for config in settings]
    expected = [
        *(booster.predict(values) for booster in boosters),
        np.full(300, np.nan),
    ]
    calls = []
    monkeypatch.setattr(
        "gridcast.models.trees.encode",
        lambda *args: calls.append(args) or encode(*args),
    )
    np.testing.assert_array_equal(predict_all([*boosters, None], values).T, expected)
    assert len(calls) == 2


def expected_tree_output(trees, tree, node, codes, coalition):
    """Return a tree's expected output for one row, given only the features in ``coalition``."""
    if not trees.gain[tree, node]:
        return trees.value[tree, node]
    children = (2 * node + 1, 2 * node + 2)
    feature = trees.feature[tree, node]
    outputs = [
        expected_tree_output(trees, tree, child, codes, coalition) for child in children
    ]
    if feature not in coalition:
        return np.average(outputs, weights=trees.rows[tree, children])
    if codes[feature] == MISSING_BIN:
        return outputs[int(trees.missing_right[tree, node])]
    return outputs[int(codes[feature] > trees.cut[tree, node])]


@pytest.mark.parametrize("depth", [1, 4, 6])
def test_shapley_values_match_mean_over_all_permutations(depth):
    values, labels = sample(120)
    booster = boost(values, labels, BoostSettings(n_trees=3, max_depth=depth))[
        0
    ].booster
    base_value, shap_values = shapley_values(booster, values[:5])
    np.testing.assert_allclose(
        base_value + shap_values.sum(axis=1), booster.predict(values[:5])
    )
    for codes, contributions in zip(encode(values[:5], booster.edges).T, shap_values):
        coalition_values = {
            frozenset(coalition): sum(
                expected_tree_output(booster.trees, tree, 0, codes, coalition)
                for tree in range(3)
            )
            for size in range(5)
            for coalition in itertools.combinations(range(4), size)
        }
        expected = np.zeros(4)
        for order, size in itertools.product(
            itertools.permutations(range(4)), range(4)
        ):
            marginal = (
                coalition_values[frozenset(order[: size + 1])]
                - coalition_values[frozenset(order[:size])]
            )
            expected[order[size]] += marginal / math.factorial(4)
        np.testing.assert_allclose(contributions, expected, atol=1e-10)


def test_search_candidates_are_distinct_reproducible_grid_points():
    search = RandomSearch(base=BoostSettings(seed=7))
    candidates = search.candidates()
    assert search.size == 11_664 and len(set(candidates)) == 10
    assert candidates == search.candidates() != replace(search, seed=1).candidates()
    for settings in candidates:
        assert settings.seed == 7
        assert all(
            getattr(settings, name) in values for name, values in DEFAULT_GRID.items()
        )
    assert len(RandomSearch({"max_depth": [2, 3, 3]}).candidates()) == 2


def test_invalid_settings_are_rejected():
    with pytest.raises(ValueError, match="gamma"):
        RandomSearch({"gamma": [1]})
    with pytest.raises(ValueError, match="row_sampling"):
        BoostSettings(row_sampling=0)


@pytest.mark.parametrize("n_fitted", [1, 14, 900])
def test_bitwise_routing_of_large_inputs_matches_tree_traversal(monkeypatch, n_fitted):
    booster = boost(*sample(n_fitted), BoostSettings(n_trees=8, max_depth=7))[0].booster
    trees = booster.trees
    codes = encode(sample(12_003, seed=1)[0], booster.edges)
    roots = trees.roots[:, None].repeat(12_003, axis=1)
    monkeypatch.delattr(type(trees), "_below_roots")
    for levels in range(1, 8):
        expected = trees.descend(codes, levels, roots) - roots
        np.testing.assert_array_equal(trees.reached(codes, levels), expected)
