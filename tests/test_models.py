"""Tests for training, tuning and forecasting on Spark, using synthetic data with a known signal."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import functions as F

from gridcast.errors import MissingColumnError
from gridcast.models import shapley, training
from gridcast.models.boosting import BinnedBlock, BoostingProgress, InitialState
from gridcast.models.forecaster import BoostedForecaster, ForecastProblem, fit
from gridcast.models.mllib import fit_regressor
from gridcast.models.settings import BoostSettings, RandomSearch
from gridcast.models.training import ModelSpec
from gridcast.models.trees import Booster
from gridcast.operators import splits
from gridcast.settings import Holdout
from tests.builders import from_pandas, synthetic_examples, sorted_tuples
from tests.oracle import assert_same_rows

PROBLEM = ForecastProblem(
    ("signal", "noise", "patchy", "constant", "absent"), horizons=(0, 5, 9)
)
FAST_SETTINGS = BoostSettings(n_trees=15, max_depth=3, learning_rate=0.3)
SEARCH = RandomSearch(
    {"learning_rate": [0.01, 0.4], "max_depth": [1, 3]}, n_folds=2, base=FAST_SETTINGS
)


@pytest.fixture(scope="module")
def examples(spark):
    return splits.with_split(from_pandas(spark, synthetic_examples()), Holdout())


@pytest.fixture(scope="module")
def train(examples):
    return examples.where("split = 'train'")


@pytest.fixture(scope="module")
def later(examples):
    return examples.where("split = 'test'")


@pytest.fixture(scope="module")
def forecaster(train):
    return fit(train, FAST_SETTINGS, PROBLEM)


def test_models_learn_from_values_and_missingness(forecaster, later):
    (_, n_rows, mae_0), (_, _, mae_5), unlabelled = sorted_tuples(
        forecaster.evaluate(later, "mae")
    )
    assert n_rows == 120 and mae_0 < 1.5 and mae_5 < 1.2
    assert unlabelled == (9, 0, None)


def test_forecasts_are_finite_when_all_features_are_null(forecaster, later):
    all_null_df = later.withColumns(
        dict.fromkeys(PROBLEM.features, F.lit(None).cast("double"))
    )
    row = forecaster.predict(all_null_df).first()
    assert np.isfinite([row.yhat_t0, row.yhat_t5]).all() and row.yhat_t9 is None


def test_importances_identify_informative_features(spark, forecaster):
    importances = (
        forecaster.importances(spark).toPandas().set_index(["horizon", "feature"])
    )
    assert importances.scaled[0, "signal"] == importances.scaled[5, "patchy"] == 1
    assert (
        importances.importance[0, "constant"]
        == importances.importance[0, "absent"]
        == 0
    )
    assert list(importances.importance.groupby("horizon").sum()) == pytest.approx(
        [1, 1, 0]
    )
    assert importances.scaled[9].isna().all()


def test_fit_is_invariant_to_row_order_and_partitioning(forecaster, train, later):
    refitted = fit(
        train.repartition(7).select(*reversed(train.columns)), FAST_SETTINGS, PROBLEM
    )
    assert sorted_tuples(refitted.predict(later)) == sorted_tuples(
        forecaster.predict(later)
    )


def test_blocks_checkpoints_and_cache_eviction_do_not_change_models(
    examples, monkeypatch
):
    specs = [
        ModelSpec(
            "target_0", replace(FAST_SETTINGS, n_trees=7, max_depth=2, l1_penalty=1)
        ),
        ModelSpec(
            "target_0",
            replace(FAST_SETTINGS, n_trees=2, min_leaf_rows=9, bins=8, overlap=False),
        ),
        ModelSpec(
            "target_5", replace(FAST_SETTINGS, max_depth=1, learning_rate=1, patience=2)
        ),
        ModelSpec("target_9", replace(FAST_SETTINGS, n_trees=2, min_leaf_rows=9)),
    ]
    subtract = training.RowBlocks.subtract
    is_test = F.col("split") == "test"

    def evict_cache_and_subtract(blocks, grown_trees):
        for (
            cached_rdd
        ) in examples.sparkSession.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist()
        subtract(blocks, grown_trees)

    monkeypatch.setattr(training.RowBlocks, "subtract", evict_cache_and_subtract)
    monkeypatch.setattr(training, "PASSES_PER_CHECKPOINT", 3)
    monkeypatch.setattr(training, "_BLOCKS_PER_SUM", 2)
    actual = sorted_tuples(
        training.train(
            examples, PROBLEM.features, specs, PROBLEM.row_key, [is_test], 130
        )
    )
    assert len(actual[2][3]) < FAST_SETTINGS.n_trees and actual[3] == (
        3,
        0,
        [],
        [],
        None,
    )
    for (label, settings, _), (_, n_rows, *curves, booster) in zip(specs[:3], actual):
        df = training.select_training_rows(
            examples, PROBLEM.features, [label], PROBLEM.row_key, is_test
        )
        values, labels, _, held_out = arrays = training.to_training_arrays(df.toArrow())
        initial_state = InitialState.from_rows(
            values[~held_out], labels[~held_out], settings.bins
        )
        (expected,) = BoostingProgress(settings, initial_state).finish_on(
            BinnedBlock.of(initial_state, *arrays)
        )
        assert n_rows == expected.n_rows
        np.testing.assert_allclose(
            curves, [expected.fit_mse, expected.valid_mae], rtol=1e-9
        )
        assert (
            Booster.from_bytes(booster).predict(values)
            == expected.booster.predict(values)
        ).all()


def test_no_partition_holds_all_pooled_examples(train, monkeypatch):
    survey = training.RowBlocks.survey
    partition_sizes = []

    def record_partition_sizes(blocks, *args):
        for partition in blocks._cached[-1].glom().collect():
            partition_sizes.append(
                sum(len(arrays["row_hash"]) for _, arrays, _ in partition)
            )
        return survey(blocks, *args)

    monkeypatch.setattr(training.RowBlocks, "survey", record_partition_sizes)
    fit(train, replace(FAST_SETTINGS, n_trees=1, max_depth=1), PROBLEM)
    assert 0 < max(partition_sizes) < 0.6 * train.count()


def test_shuffled_histogram_count_is_independent_of_block_count(train, monkeypatch):
    partition_by, shuffle_counts = RDD.partitionBy, []

    def record_shuffle_count(rdd, *args):
        shuffle_counts.append(rdd.count())
        return partition_by(rdd, *args)

    monkeypatch.setattr(RDD, "partitionBy", record_shuffle_count)
    for block_rows in (PROBLEM.block_rows, 100):
        fit(
            train,
            replace(FAST_SETTINGS, n_trees=1, max_depth=1),
            replace(PROBLEM, block_rows=block_rows),
        )
    assert shuffle_counts[:2] == shuffle_counts[2:]


def test_distributing_models_across_task_groups_preserves_predictions(
    train, monkeypatch
):
    assert training.PartitionLayout.of(100_000, 20, training.BLOCK_ROWS, cores=12) == (
        4,
        2,
        6,
    )
    specs = [
        ModelSpec("target_0", replace(FAST_SETTINGS, n_trees=n, max_depth=2))
        for n in (1, 2, 3)
    ]

    def train_and_predict():
        fitted = training.train(train, PROBLEM.features, specs, PROBLEM.row_key)
        return [
            Booster.from_bytes(row[-1]).predict(np.eye(5)).tolist()
            for row in sorted_tuples(fitted)
        ]

    expected = train_and_predict()
    monkeypatch.setattr(
        training.PartitionLayout, "of", lambda *_: training.PartitionLayout(6, 3, 2)
    )
    monkeypatch.setattr(training, "PASSES_PER_CHECKPOINT", 3)
    monkeypatch.setattr(training, "_BLOCKS_PER_SUM", 2)
    assert train_and_predict() == expected


def test_folds_share_cores_until_tasks_become_large():
    def count_tasks_per_fold(fold_rows):
        sizes = [((fold + 1) * fold_rows, fold * fold_rows) for fold in (1, 2, 3)]
        layouts = training.PartitionLayout.sharing(
            sizes, [20] * 3, training.BLOCK_ROWS, cores=12
        )
        return [layout.shards * layout.teams for layout in layouts]

    assert count_tasks_per_fold(0) == [2, 2, 2]
    assert count_tasks_per_fold(34_000) == [2, 4, 6]
    assert count_tasks_per_fold(340_000) == [6, 12, 18]


def test_training_rows_are_not_recached_per_tree(train, monkeypatch):
    persist, cached_rdds = RDD.persist, []
    monkeypatch.setattr(
        RDD, "persist", lambda *args: cached_rdds.append(args[0]) or persist(*args)
    )
    fit(train, replace(FAST_SETTINGS, n_trees=6), PROBLEM)
    assert len(cached_rdds) == 3 and not any(rdd.is_cached for rdd in cached_rdds)


def test_dominant_model_bundle_is_sharded_across_all_tasks(train, monkeypatch):
    specs = [
        ModelSpec("target_0", replace(FAST_SETTINGS, n_trees=n, max_depth=n))
        for n in (1, 2, 4)
    ]
    sharing = training.PartitionLayout.sharing
    layouts = []

    def record_six_core_layouts(sizes, n_bundles, block_rows, _):
        layouts.extend(sharing(sizes, n_bundles, block_rows, 6))
        return layouts

    monkeypatch.setattr(training, "_ROWS_WORTH_A_TASK", 1)
    monkeypatch.setattr(training.PartitionLayout, "sharing", record_six_core_layouts)
    training.train(train, PROBLEM.features, specs, PROBLEM.row_key)
    assert layouts == [(6, 6, 1)]


def test_fit_with_default_tree_count_materializes_rows_once(train, monkeypatch):
    scratch_table = training.ScratchTable
    purposes = []

    def record_purpose(df, purpose, **options):
        purposes.append(purpose)
        return scratch_table(df, purpose, **options)

    monkeypatch.setattr(training, "ScratchTable", record_purpose)
    fit(train, BoostSettings(max_depth=1), PROBLEM)
    assert purposes == ["codes"]


def test_deepest_tree_in_bundle_gets_dedicated_split_search_task(train, monkeypatch):
    partition_by = RDD.partitionBy
    tree_assignments = []

    def record_tree_assignments(*args):
        rdd = partition_by(*args)
        tree_assignments.append(
            [{key[1] for key in keys} for keys in rdd.keys().glom().collect()]
        )
        return rdd

    monkeypatch.setattr(RDD, "partitionBy", record_tree_assignments)
    monkeypatch.setattr(training, "parallelism", lambda _: 4)
    fit(train, replace(FAST_SETTINGS, n_trees=3), PROBLEM)
    assert tree_assignments[2] == [{-1, 1, 2}, {0}]


def test_overlapping_views_count_values_once_and_get_separate_bin_edges(train):
    subsets = [F.col("market_id") <= 2, F.col("market_id") >= 1, F.lit(True)]
    views = [F.when(subset, False) for subset in subsets]
    counts_df = training._value_counts(train, ["signal"], views)
    assert counts_df.agg(F.sum("count")).first()[0] == train.count()
    specs = [
        ModelSpec("target_0", replace(FAST_SETTINGS, n_trees=1, max_depth=1), n)
        for n in range(3)
    ]
    fitted = sorted_tuples(
        training.train(train, ["signal"], specs, PROBLEM.row_key, views)
    )
    for subset, (*_, booster) in zip(subsets, fitted, strict=True):
        values = np.array(sorted_tuples(train.where(subset), "signal"))
        expected = InitialState.from_rows(values, values, FAST_SETTINGS.bins).edges
        np.testing.assert_array_equal(Booster.from_bytes(booster).edges, expected)


def test_blocks_store_training_rows_before_held_out_rows(examples, monkeypatch):
    survey, masks = training.RowBlocks.survey, []

    def record_held_out_masks(blocks, *args):
        masks.extend(
            arrays["held_out"].tolist() for _, arrays, _ in blocks._cached[-1].collect()
        )
        return survey(blocks, *args)

    monkeypatch.setattr(training.RowBlocks, "survey", record_held_out_masks)
    specs = [ModelSpec("target_0", replace(FAST_SETTINGS, n_trees=1, max_depth=1))]
    training.train(
        examples, PROBLEM.features, specs, PROBLEM.row_key, [F.col("split") == "test"]
    )
    assert masks and all(mask == sorted(mask) and mask[0] != mask[-1] for mask in masks)


def test_core_allocation_per_view_is_divisible_among_task_groups():
    sizes = [(1_360_000, 1_360_000), (1_020_000, 1_020_000)]
    layouts = training.PartitionLayout.sharing(
        sizes, [2, 2], training.BLOCK_ROWS, cores=12
    )
    assert [layout.shards * layout.teams for layout in layouts] == [6, 6]


def test_shuffled_histograms_use_at_most_five_bytes_per_cell(train, monkeypatch):
    partition_by, byte_sizes = RDD.partitionBy, []

    def record_histogram_sizes(rdd, *args):
        histograms = [
            histogram for (_, tree, _), histogram in rdd.collect() if tree >= 0
        ]
        byte_sizes.extend(
            sum(part.nbytes for part in histogram) for histogram in histograms
        )
        return partition_by(rdd, *args)

    monkeypatch.setattr(RDD, "partitionBy", record_histogram_sizes)
    fit(
        train,
        replace(FAST_SETTINGS, n_trees=1, max_depth=1, column_sampling=1),
        PROBLEM,
    )
    assert (
        0
        < max(byte_sizes)
        <= 5 * len(PROBLEM.features) * len(PROBLEM.horizons) * (FAST_SETTINGS.bins + 1)
    )


def test_empty_training_set_yields_null_forecasts(train, later):
    empty_forecaster = fit(train.limit(0), FAST_SETTINGS, PROBLEM)
    assert sorted_tuples(
        empty_forecaster.timeline(later).agg(F.count("*"), F.count("yhat"))
    ) == [(360, 0)]


def test_save_and_load_preserves_forecasts(forecaster, later, output):
    forecaster.save(output.table("models"))
    loaded = BoostedForecaster.load(output.table("models"))
    assert (loaded.features, loaded.models[5].settings) == (
        PROBLEM.features,
        FAST_SETTINGS,
    )
    reordered_df = later.select(*reversed(later.columns))
    assert sorted_tuples(loaded.timeline(reordered_df)) == sorted_tuples(
        forecaster.timeline(later)
    )
    with pytest.raises(MissingColumnError, match="noise"):
        loaded.predict(later.drop("noise"))


def test_shapley_contributions_sum_to_forecasts(forecaster, later):
    keys = ["market_id", "origin", "horizon"]
    total = (F.sum("contribution") + F.max("base_value")).alias("yhat")
    reconstructed_df = shapley.explain(forecaster, later).groupBy(*keys).agg(total)
    assert_same_rows(reconstructed_df, forecaster.timeline(later).select(*keys, "yhat"))


def test_explain_does_not_shuffle_examples_per_model(forecaster, later, monkeypatch):
    models = {
        horizon: forecaster.models[PROBLEM.horizons[horizon // 3]]
        for horizon in range(8)
    }
    large_forecaster = BoostedForecaster(PROBLEM.features, models)
    repartition = type(later).repartitionById
    shuffled_dfs = []
    monkeypatch.setattr(
        type(later),
        "repartitionById",
        lambda *args: shuffled_dfs.append(args[0]) or repartition(*args),
    )
    keys = ["market_id", "origin", "horizon"]
    shapley_df = shapley.explain(large_forecaster, later)
    assert [df.count() for df in shuffled_dfs] == [2 * later.count()]
    labelled_df = later.withColumns(
        {f"target_{horizon}": F.lit(0.0) for horizon in models}
    )
    for yhat in (F.sum("contribution") + F.max("base_value"), F.max("yhat")):
        actual = shapley_df.groupBy(*keys).agg(yhat.alias("yhat"))
        assert_same_rows(
            actual, large_forecaster.timeline(labelled_df).select(*keys, "yhat")
        )


def test_mllib_regressors_can_replace_boosted_trees(train, later):
    regressors = {0: GBTRegressor(maxIter=2, seed=1), 5: LinearRegression(regParam=0.1)}
    scores = sorted_tuples(
        fit_regressor(train, regressors, PROBLEM).evaluate(later, "mae")
    )
    assert (
        scores[0][2] < 1.5 and np.isfinite(scores[1][2]) and scores[2] == (9, 0, None)
    )
