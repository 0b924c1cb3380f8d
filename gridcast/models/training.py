"""Distributed training of many gradient-boosted models over row-partitioned examples.

The examples are binned once into bounded-size blocks that stay in their partitions. All models are
then trained in lockstep, regardless of label, settings or fold. Each pass is one Spark job: every
task computes histograms for one shard of blocks and one group of models (a "team"), a shuffle sums
them across shards, and only the best splits are collected. The number of jobs is thus independent
of the number of models, and the size of the collected results is independent of the row count.

As in MLlib, the training loop uses RDDs: it runs hundreds of short jobs over cached arrays, which
would not benefit from query optimization.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from gridcast.functions.numbers import finite
from gridcast.models.arrays import (
    from_planes,
    serialize_arrays,
    to_matrix,
    to_planes,
    deserialize_arrays,
    to_double_array,
)
from gridcast.models.boosting import (
    BinnedBlock,
    FitResult,
    TreeGrower,
    BoostingProgress,
    InitialState,
    downcast_integers,
)
from gridcast.models.settings import BoostSettings
from gridcast.models.trees import EDGE_BITS, Trees, edge_quantiles
from gridcast.operators.frames import parallelism, require_columns, union_all
from gridcast.sources.storage import ScratchTable

BLOCK_ROWS = 32_768
TREES_PER_CACHE = 3
# A checkpoint truncates the lineage of cached RDDs, but has to rewrite and shuffle all rows.
PASSES_PER_CHECKPOINT = 40 * TREES_PER_CACHE

_MIN_SHARDS = 2
_BLOCKS_PER_SHARD = 32
_ROWS_WORTH_A_TASK = 4096
_MIN_ROWS_PER_SYNC = 250_000
_MAX_BUNDLE_SIZE = 12
_BLOCKS_PER_SUM = 64
_ROWS_PER_HISTOGRAM_BATCH = 200_000
_RESIDUALS_PER_HISTOGRAM_BATCH = 12_000_000
_ERRORS_KEY = -1

# ((task, shard, block ID), arrays shared by all models, residuals by bundle ID).
_BlockRecord = tuple[tuple[int, int, int], dict[str, np.ndarray], dict[int, np.ndarray]]
# Partial sums to aggregate across shards, keyed by (bundle ID, tree index or _ERRORS_KEY, shard).
_KeyedSums = tuple[tuple[int, int, int], np.ndarray]

_FIT_RESULT_SCHEMA = pa.schema(
    {
        "model": pa.int32(),
        "n_rows": pa.int64(),
        "fit_mse": pa.list_(pa.float64()),
        "valid_mae": pa.list_(pa.float64()),
        "booster": pa.binary(),
    }
)


class ModelSpec(NamedTuple):
    """Specification of one model: its label column, boosting settings and view of the examples."""

    label: str
    settings: BoostSettings
    view: int = 0


class _BinningKey(NamedTuple):
    """View and bin count. Models with the same key share their binned rows."""

    view: int
    bins: int


class _ModelBundle(NamedTuple):
    """Models that differ only in their label and are trained together in one array."""

    binning: int
    settings: BoostSettings
    models: list[int]
    labels: list[int]

    @property
    def load(self) -> int:
        """Number of histograms computed per boosting round."""
        return len(self.labels) * self.settings.max_depth


class PartitionLayout(NamedTuple):
    """Partitioning of one binning: each task handles a shard of blocks and a team of bundles."""

    blocks: int
    shards: int
    teams: int

    @classmethod
    def of(
        cls, n_rows: int, n_bundles: int, block_rows: int, cores: int
    ) -> PartitionLayout:
        """Compute a layout with bounded block and shard sizes and at least two shards.

        Every shard shuffles full histograms in every pass, so spare cores are used for more teams
        first, and for more shards only once each bundle has its own team.
        """
        n_tasks = min(cores, n_rows * n_bundles // _ROWS_WORTH_A_TASK)
        n_blocks = max(1, math.ceil(n_rows / block_rows))
        min_shards = max(math.ceil(n_blocks / _BLOCKS_PER_SHARD), _MIN_SHARDS)
        n_teams = max(1, min(n_tasks // min_shards, n_bundles))
        concurrent_shards = max(1, n_tasks // n_teams)
        n_shards = math.ceil(min_shards / concurrent_shards) * concurrent_shards
        return cls(math.ceil(n_blocks / n_shards) * n_shards, n_shards, n_teams)

    @classmethod
    def sharing(
        cls,
        sizes: Sequence[tuple[int, int]],
        n_bundles: Sequence[int],
        block_rows: int,
        cores: int,
    ) -> list[PartitionLayout]:
        """Compute layouts for binnings trained together, from their (total, training) row counts.

        Task startup can cost more than the work itself, so the cores are divided among the
        binnings, and a core runs several tasks per pass only if they are long-running. Allocated
        cores count as busy only to the extent that whole shards and teams can use them.
        """
        work = np.array([train_rows for _, train_rows in sizes]) * n_bundles
        waves = max(
            1, min(work.sum() // (cores * _MIN_ROWS_PER_SYNC), np.count_nonzero(work))
        )
        slots = [_MIN_SHARDS] * len(sizes)

        def build_layout(binning: int) -> PartitionLayout:
            return cls.of(
                sizes[binning][0], n_bundles[binning], block_rows, slots[binning]
            )

        layouts = list(map(build_layout, range(len(sizes))))
        for _ in range(waves * cores - sum(slots)):
            busy_slots = np.minimum(
                slots, [layout.shards * layout.teams for layout in layouts]
            )
            slowest = np.argmax(work / busy_slots)
            slots[slowest] += 1
            layouts[slowest] = build_layout(slowest)
        return layouts


def train(
    examples: DataFrame,
    features: Sequence[str],
    specs: Sequence[ModelSpec],
    row_key: Sequence[str],
    views: Sequence[Column] = (),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Fit one model per spec. A null label excludes an example from that label's models only.

    Args:
        row_key: columns that identify an example. Their hash determines its block and seeds row
            sampling.
        views: one boolean column per view: false for training rows, true for validation rows
            (scored after each tree) and null for ignored rows. Defaults to a single view that
            trains on all rows.

    Returns:
        One row per ``model`` (an index into ``specs``) with the training row count ``n_rows``, the
        learning curves ``fit_mse`` and ``valid_mae``, and the serialized ``booster``, which is null
        if the model had no training rows.
    """
    labels = list(dict.fromkeys(spec.label for spec in specs))
    binnings = list(
        dict.fromkeys(_BinningKey(spec.view, spec.settings.bins) for spec in specs)
    )
    roles = [(views or [F.lit(False)])[binning.view] for binning in binnings]
    exploded = examples.select(
        "*", F.posexplode(F.array(*roles)).alias("_binning", "_role")
    )
    rows = select_training_rows(
        exploded.dropna(subset="_role"), features, labels, row_key, F.col("_role")
    )
    value_counts = _value_counts(examples, features, roles)
    sizes, initial_states = _compute_initial_states(
        rows, value_counts, binnings, len(features), len(labels)
    )

    fit_results = dict.fromkeys(range(len(specs)), FitResult(0, [], [], None))
    if bundles := [
        b for b in _build_bundles(specs, binnings, labels) if b.binning in sizes
    ]:
        runs = [
            BoostingProgress(b.settings, initial_states[b.binning].of_labels(b.labels))
            for b in bundles
        ]
        workloads = [
            (sizes.get(i, (0, 0)), _count_balanced_groups(bundles, i))
            for i in range(len(binnings))
        ]
        layouts = PartitionLayout.sharing(
            *zip(*workloads), block_rows, parallelism(rows.sparkSession)
        )
        blocks = RowBlocks(
            _build_binned_blocks(
                rows, initial_states, [layout.blocks for layout in layouts]
            ),
            layouts,
            bundles,
        )
        try:
            _run_boosting(blocks, dict(enumerate(runs)))
        finally:
            blocks.release()
        for bundle, run in zip(bundles, runs):
            fit_results.update(zip(bundle.models, run.results()))
    records = [
        {
            "model": model,
            **fit._asdict(),
            "booster": fit.booster and fit.booster.to_bytes(),
        }
        for model, fit in fit_results.items()
    ]
    return examples.sparkSession.createDataFrame(
        pa.Table.from_pylist(records, _FIT_RESULT_SCHEMA)
    )


def select_training_rows(
    examples: DataFrame,
    features: Sequence[str],
    labels: Sequence[str],
    row_key: Sequence[str],
    held_out: Column | None = None,
) -> DataFrame:
    """Project the examples to the schema that :func:`to_training_arrays` expects."""
    require_columns(examples, [*row_key, *features, *labels], "the examples")
    return examples.select(
        *(name for name in examples.columns if name not in (*features, *labels)),
        to_double_array(features).alias("values"),
        to_double_array(labels).alias("labels"),
        F.xxhash64(*row_key).alias("row_hash"),
        (F.lit(False) if held_out is None else held_out.eqNullSafe(True)).alias(
            "held_out"
        ),
    )


def to_training_arrays(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Convert :func:`select_training_rows` output to feature, label, hash and held-out arrays."""
    matrices = to_matrix(table["values"]), to_matrix(table["labels"])
    return *matrices, table["row_hash"].to_numpy(), table["held_out"].to_numpy()


class RowBlocks:
    """Binned examples and their residuals, cached with one partition per (shard, team) pair.

    Bin codes are written once and residuals are checkpointed periodically. A lost partition is
    recomputed from these two tables and the trees built since. The cache may also lag by a few
    trees: reapplying them is cheaper than rewriting and rereading all cached rows in every pass.
    """

    def __init__(
        self,
        binned: DataFrame,
        layouts: Sequence[PartitionLayout],
        bundles: Sequence[_ModelBundle],
    ) -> None:
        self._spark = binned.sparkSession
        self._layouts = layouts
        self._first_tasks = list(
            accumulate((layout.shards * layout.teams for layout in layouts), initial=0)
        )
        self._codes = ScratchTable(binned, "codes", maxRecordsPerFile=1)
        self._residuals: ScratchTable | None = None
        self._broadcasts: list[Broadcast] = []
        self._cached: list[RDD] = []
        teams = [
            _assign_bundle_groups(bundles, binning, layout.teams)
            for binning, layout in enumerate(layouts)
        ]

        def to_initial_record(row: Row) -> _BlockRecord:
            labels = deserialize_arrays(row.labels)["residual"]
            residuals = {
                i: labels[bundles[i].labels] for i in teams[row.binning][row.team]
            }
            return (
                (row.task, row.shard, row.block),
                deserialize_arrays(row.arrays),
                residuals,
            )

        self._cache(self._by_task(self._copies()).rdd.map(to_initial_record))

    def survey(
        self, growers_by_bundle: Mapping[int, list[TreeGrower]]
    ) -> dict[int, list[np.ndarray]]:
        """Run one pass. Return each bundle's errors, then the best splits of its growing trees."""
        growers_broadcast = self._spark.sparkContext.broadcast(
            cloudpickle.dumps(growers_by_bundle)
        )

        def compute_partial_sums(
            records: Iterable[_BlockRecord],
        ) -> Iterator[_KeyedSums]:
            growers = pickle.loads(growers_broadcast.value)
            totals = {}
            for shard, by_bundle in _iter_block_batches(records):
                for bundle in by_bundle.keys() & growers.keys():
                    blocks = by_bundle.pop(bundle)
                    key = (bundle, _ERRORS_KEY, shard)
                    totals[key] = sum(
                        map(BinnedBlock.errors, blocks), totals.get(key, 0)
                    )
                    for tree, sums in enumerate(
                        BinnedBlock.to_fit(blocks).histograms(growers[bundle])
                    ):
                        if (key := (bundle, tree, shard)) in totals:
                            sums = downcast_integers(
                                np.add(totals[key], sums, dtype=np.int64)
                            )
                        totals[key] = sums
            yield from totals.items()

        def find_best_splits(sums: Iterable[_KeyedSums]) -> Iterator[_KeyedSums]:
            growers = pickle.loads(growers_broadcast.value)
            for key, total in sums:
                bundle, tree, _ = key
                yield key, (
                    total
                    if tree == _ERRORS_KEY
                    else growers[bundle][tree].best_splits(total)
                )

        n_tasks = min(2 * len(growers_by_bundle), parallelism(self._spark))
        n_shards = max(layout.shards for layout in self._layouts)
        totals_rdd = _sum_over_shards(
            self._current.mapPartitions(compute_partial_sums), n_shards, n_tasks
        )
        results_rdd = totals_rdd.mapPartitions(find_best_splits)
        results = defaultdict(list)
        for (bundle, *_), result in sorted(results_rdd.collect()):
            results[bundle].append(result)
        results_rdd.cleanShuffleDependencies()
        growers_broadcast.destroy()
        self._drop_older()
        return results

    def subtract(self, new_trees: Mapping[int, Trees | None]) -> None:
        """Subtract new trees' predictions from the residuals, and drop any bundles not listed."""
        trees_broadcast = self._spark.sparkContext.broadcast(
            {bundle: vars(trees) for bundle, trees in new_trees.items() if trees}
        )
        self._broadcasts.append(trees_broadcast)
        active_bundles = set(new_trees)

        def update_residuals(record: _BlockRecord) -> _BlockRecord:
            key, arrays, residuals = record
            updated = {
                bundle: residuals[bundle]
                for bundle in residuals.keys() & active_bundles
            }
            for bundle in updated.keys() & trees_broadcast.value.keys():
                predictions = Trees(**trees_broadcast.value[bundle]).predict(
                    arrays["codes"]
                )
                updated[bundle] = np.subtract(
                    updated[bundle], predictions, out=predictions
                )
            return key, arrays, updated

        self._current, self._trees_behind = (
            self._current.map(update_residuals),
            self._trees_behind + 1,
        )
        if self._trees_behind == TREES_PER_CACHE:
            self._cache(self._current)

    def checkpoint(self) -> None:
        """Write the residuals to shared storage and truncate their lineage."""

        def serialize_residuals(record: _BlockRecord) -> tuple[int, int, int, bytes]:
            return *record[0], serialize_arrays(
                {str(bundle): residual for bundle, residual in record[2].items()}
            )

        def restore_records(rows: Iterator[Row]) -> Iterator[_BlockRecord]:
            for codes_row, row in zip(rows, rows, strict=True):
                residuals = {
                    int(bundle): residual
                    for bundle, residual in deserialize_arrays(row.residuals).items()
                }
                yield (row.task, row.shard, row.block), deserialize_arrays(
                    codes_row.arrays
                ), residuals

        residuals_df = self._spark.createDataFrame(
            self._current.map(serialize_residuals),
            "task int, shard int, block int, residuals binary",
        )
        residuals = ScratchTable(residuals_df, "residuals", maxRecordsPerFile=1)
        combined_df = union_all(
            [self._copies().select("task", "block", "arrays"), residuals.rows]
        )
        paired_df = self._by_task(combined_df).sortWithinPartitions(
            "block", F.isnull("arrays")
        )
        self._cache(paired_df.rdd.mapPartitions(restore_records))
        self._drop_history()
        self._residuals = residuals

    def release(self) -> None:
        """Release all cached RDDs, broadcast variables and scratch tables."""
        self._drop_history()
        self._cached.pop().unpersist()
        self._codes.release()

    def _copies(self) -> DataFrame:
        """Replicate each stored block once per ``team`` and assign its ``shard`` and ``task``."""
        binning, team = F.col("binning"), F.col("team")
        _, n_shards, n_teams = (
            F.lit(list(counts))[binning] for counts in zip(*self._layouts)
        )
        replicated = self._codes.rows.withColumn(
            "team", F.explode(F.sequence(F.lit(0), n_teams - 1))
        )
        shard = F.col("block") % n_shards
        task = F.lit(self._first_tasks)[binning] + team * n_shards + shard
        return replicated.withColumns({"shard": shard, "task": task})

    def _by_task(self, blocks: DataFrame) -> DataFrame:
        # Later views, such as expanding folds, tend to be larger, so schedule their tasks first.
        n_tasks = self._first_tasks[-1]
        return blocks.repartitionById(n_tasks, n_tasks - 1 - F.col("task"))

    def _cache(self, blocks: RDD) -> None:
        # The records are already pickled, and too short-lived to be worth compressing.
        self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        self._current, self._trees_behind = blocks, 0

    def _drop_older(self) -> None:
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()

    def _drop_history(self) -> None:
        self._drop_older()
        while self._broadcasts:
            self._broadcasts.pop().destroy()
        if self._residuals:
            self._residuals.release()


def _run_boosting(blocks: RowBlocks, runs: Mapping[int, BoostingProgress]) -> None:
    """Train all bundles in lockstep. Each tree's errors are aggregated in the following pass."""
    for pass_number in count(1):
        results, new_trees = (
            blocks.survey({i: run.next_pass() for i, run in runs.items()}),
            {},
        )
        for bundle_id, (errors, *splits) in results.items():
            run = runs[bundle_id]
            if len(run.errors) < len(run.trees):
                run.errors.append(errors)
            if not run.is_finished:
                new_trees[bundle_id] = run.split(splits)
        if not (runs := {bundle_id: runs[bundle_id] for bundle_id in new_trees}):
            return
        if any(new_trees.values()):
            blocks.subtract(new_trees)
        if pass_number % PASSES_PER_CHECKPOINT == 0:
            blocks.checkpoint()


def _iter_block_batches(
    records: Iterable[_BlockRecord],
) -> Iterator[tuple[int, dict[int, list[BinnedBlock]]]]:
    """Yield a task's records in bounded-size batches of (shard, blocks by bundle).

    Batching amortizes the cost of the histogram tables over several blocks.
    """
    by_bundle = defaultdict(list)
    n_rows = 0
    n_residuals = 0
    for (_, shard, _), arrays, residuals in records:
        for bundle, residual in residuals.items():
            by_bundle[bundle].append(BinnedBlock(residual=residual, **arrays))
            n_residuals += residual.size
        n_rows += len(arrays["row_hash"])
        if (
            n_rows >= _ROWS_PER_HISTOGRAM_BATCH
            or n_residuals >= _RESIDUALS_PER_HISTOGRAM_BATCH
        ):
            yield shard, by_bundle
            by_bundle = defaultdict(list)
            n_rows = 0
            n_residuals = 0
    if by_bundle:
        yield shard, by_bundle


def _sum_over_shards(partial_sums: RDD, n_shards: int, n_tasks: int) -> RDD:
    """Sum across shards, using tree aggregation to limit the fan-in of each task."""
    n_groups = math.ceil(n_shards / _BLOCKS_PER_SUM)

    def encode_sums(sums: np.ndarray) -> np.ndarray | list[np.ndarray]:
        return list(map(to_planes, sums)) if sums.dtype.kind == "i" else sums

    def merge_sums(records: Iterable[_KeyedSums]) -> Iterable[_KeyedSums]:
        totals = {}
        for (bundle, tree, shard), payload in records:
            array = (
                np.stack(list(map(from_planes, payload)))
                if isinstance(payload, list)
                else payload
            )
            key = (bundle, tree, shard % n_groups)
            totals[key] = np.add(
                totals.get(key, 0), array, out=totals.get(key), dtype=float
            )
        return totals.items()

    def get_partition_id(key: tuple[int, int, int]) -> int:
        # A bundle's oldest tree has as many nodes to split as all its other trees combined.
        bundle, tree, shard = key
        return shard % n_groups * n_tasks + (2 * bundle + (tree == 0)) % n_tasks

    summed = (
        partial_sums.mapValues(encode_sums)
        .partitionBy(n_groups * n_tasks, get_partition_id)
        .mapPartitions(merge_sums)
    )
    return summed if n_groups == 1 else _sum_over_shards(summed, n_groups, n_tasks)


def _count_balanced_groups(bundles: Sequence[_ModelBundle], binning: int) -> int:
    """Return how many teams a binning can use before its largest bundle becomes a straggler."""
    work = [
        bundle.load * bundle.settings.n_trees
        for bundle in bundles
        if bundle.binning == binning
    ]
    return sum(work) // max(work, default=1)


def _assign_bundle_groups(
    bundles: Sequence[_ModelBundle], binning: int, n_teams: int
) -> list[list[int]]:
    """Assign a binning's bundles to teams, longest first, so load stays balanced as they finish."""
    bundle_ids = [i for i, bundle in enumerate(bundles) if bundle.binning == binning]
    bundle_ids.sort(
        key=lambda i: (bundles[i].settings.n_trees, bundles[i].load), reverse=True
    )
    teams = [[] for _ in range(n_teams)]
    for bundle_id in bundle_ids:
        min(teams, key=lambda team: sum(bundles[i].load for i in team)).append(
            bundle_id
        )
    return teams


def _build_bundles(
    specs: Sequence[ModelSpec], binnings: list[_BinningKey], labels: list[str]
) -> list[_ModelBundle]:
    models_by_config = defaultdict(list)
    for model, spec in enumerate(specs):
        models_by_config[
            binnings.index((spec.view, spec.settings.bins)), spec.settings
        ].append(model)
    bundles = []
    for config, models in models_by_config.items():
        for start in range(0, len(models), _MAX_BUNDLE_SIZE):
            batch = models[start : start + _MAX_BUNDLE_SIZE]
            bundles.append(
                _ModelBundle(
                    *config, batch, [labels.index(specs[m].label) for m in batch]
                )
            )
    return bundles


def _value_counts(
    examples: DataFrame, features: Sequence[str], roles: Sequence[Column]
) -> DataFrame:
    """Count training examples by ``fits``, ``feature`` and rounded ``value``.

    ``fits`` is a mask with one digit per role, set to 1 where the example is a training row, so
    each example is counted only once for all views. Bin edges have limited binary precision, so
    counting rounded values gives exact edges and bounds the number of rows to sort per feature.
    """
    value = F.col("value")
    train_mask = F.concat(*(F.when(~role, "1").otherwise("0") for role in roles))
    step = F.pow(2.0, F.floor(F.log2(F.abs(value))) + 1 - EDGE_BITS)
    rounded_up = F.coalesce(F.ceil(F.try_divide(value, "step")) * F.col("step"), value)
    return (
        examples.select(
            train_mask.alias("fits"), to_double_array(features).alias("values")
        )
        .filter(F.col("fits").contains("1"))
        .select("fits", F.posexplode_outer("values").alias("feature", "value"))
        .filter(finite(value).isNotNull())
        .withColumn("step", step)
        .groupBy("fits", "feature", rounded_up.alias("value"))
        .count()
    )


def _compute_initial_states(
    rows: DataFrame,
    value_counts: DataFrame,
    binnings: Sequence[_BinningKey],
    n_features: int,
    n_labels: int,
) -> tuple[dict[int, tuple[int, int]], dict[int, InitialState]]:
    """Return the (total, training) row counts and the initial state of each non-empty binning.

    Bin edges and label moments are computed from the training rows only.
    """
    is_training = ~F.col("held_out")
    value = F.col("value")
    group_keys = ["_binning", "feature"]
    levels = np.unique(
        np.concatenate([edge_quantiles(binning.bins) for binning in binnings])
    )
    window = Window.partitionBy(group_keys)
    cumulative_share = F.sum("count").over(window.orderBy("value")) / F.sum(
        "count"
    ).over(window)
    quantiles_df = (
        value_counts.select(
            "*", F.posexplode(F.split("fits", "")).alias("_binning", "fit")
        )
        .filter(F.col("fit") == "1")
        .withColumn("share", cumulative_share)
        .groupBy(group_keys)
        .agg(
            F.array(
                *(
                    F.min(F.when(F.col("share") >= level, value))
                    for level in levels.tolist()
                )
            )
        )
    )
    edges = np.full((len(binnings), n_features, len(levels)), np.nan)
    for binning, feature, quantiles in quantiles_df.collect():
        edges[binning, feature] = quantiles

    labels = [F.when(is_training, finite(F.col("labels")[i])) for i in range(n_labels)]
    moment_cols = (
        F.array(*map(agg_func, labels)) for agg_func in (F.avg, F.stddev_pop)
    )
    sizes = {}
    initial_states = {}
    counts = F.array(F.count("*"), F.count_if(is_training))
    for binning, size, *moments in (
        rows.groupBy("_binning").agg(counts, *moment_cols).collect()
    ):
        level_mask = np.isin(levels, edge_quantiles(binnings[binning].bins))
        sizes[binning] = tuple(size)
        initial_states[binning] = InitialState.from_moments(
            edges[binning][:, level_mask], *np.array(moments, float)
        )
    return sizes, initial_states


def _build_binned_blocks(
    rows: DataFrame, initial_states: Mapping[int, InitialState], block_counts: list[int]
) -> DataFrame:
    """Hash-partition each binning's rows into blocks, then bin and serialize each as one row."""

    def bin_block(table: pa.Table) -> pa.Table:
        binning = table["_binning"][:1]
        sorted_table = table.sort_by(
            [("held_out", "ascending"), ("row_hash", "ascending")]
        )
        block = BinnedBlock.of(
            initial_states[binning[0].as_py()], *to_training_arrays(sorted_table)
        )
        arrays = vars(block)
        serialized = {
            "labels": [serialize_arrays({"residual": arrays.pop("residual")})],
            "arrays": [serialize_arrays(arrays)],
        }
        return pa.table({"block": table["block"][:1], "binning": binning, **serialized})

    binning = F.col("_binning")
    offsets = list(accumulate(block_counts, initial=0))
    block = F.lit(offsets)[binning] + F.pmod(
        "row_hash", F.lit(block_counts)[binning]
    ).cast("int")
    return (
        rows.select(
            block.alias("block"), binning, "values", "labels", "row_hash", "held_out"
        )
        .repartitionById(sum(block_counts), "block")
        .groupBy("block")
        .applyInArrow(bin_block, "block int, binning int, labels binary, arrays binary")
    )
