"""Model registry that tracks named versions, their scores and the currently promoted version."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.features import DAYAHEAD_PREFIX, PRICE_PREFIX, WEATHER_PREFIX
from gridcast.jobs.output import OutputStore, compute_run_fingerprint
from gridcast.jobs.prepare import DailyMatrices
from gridcast.models.forecaster import BoostedForecaster, ForecastProblem, fit
from gridcast.models.settings import BoostSettings
from gridcast.operators.frames import run_concurrently, union_all
from gridcast.operators.scoring import TARGET_PREFIX, unpivot_horizons
from gridcast.operators.splits import FIT, TEST, TRAIN, VALIDATE, expanding_folds
from gridcast.settings import Holdout
from gridcast.sources.storage import scratch_scope
from gridcast.sources.versioned import IdempotencyKey

# Feature name prefixes that each model version may use.
FEED_VERSIONS = {
    "price": (PRICE_PREFIX,),
    "price_dayahead": (PRICE_PREFIX, DAYAHEAD_PREFIX),
    "price_weather": (PRICE_PREFIX, WEATHER_PREFIX),
    "all": (PRICE_PREFIX, DAYAHEAD_PREFIX, WEATHER_PREFIX),
}


class ModelRegistry:
    """Stores each version's models under ``versions/`` and their scores in ``model_versions``.

    ``promotions`` holds the promotion history, with the current version last.
    """

    def __init__(self, output: OutputStore) -> None:
        self._output = output
        self._promotions = output.table("promotions", "versions array<string>")

    def train(
        self,
        version: str,
        fingerprint: str,
        examples_df: DataFrame,
        settings: BoostSettings,
        problem: ForecastProblem,
    ) -> None:
        """Train a version on the ``fit`` examples and save it, unless this run already saved it."""
        table = self._output.table(f"versions/{version}")
        if not table.ends_with(fingerprint):
            fit(examples_df.filter(F.col("role") == FIT), settings, problem).save(
                table, fingerprint
            )

    def load(self, version: str) -> BoostedForecaster:
        """Load a version's models along with their features and settings."""
        return BoostedForecaster.load(self._output.table(f"versions/{version}"))

    def register(self, version: str, fingerprint: str, examples_df: DataFrame) -> None:
        """Evaluate a saved version by example ``role`` and upsert its metrics once per run."""
        forecaster = self.load(version)
        has_label = F.col("actual").isNotNull()
        is_fit, is_validation, is_test = (
            has_label & (F.col("role") == role) for role in (FIT, VALIDATE, TEST)
        )
        abs_error = F.abs(F.col("yhat") - F.col("actual"))
        horizons_df = self._output.spark.createDataFrame(
            zip(forecaster.horizons), "horizon int"
        )
        # Training examples are only counted, so skip inference for them.
        fit_df = examples_df.filter(F.col("role") == FIT)
        label_prefixes = {"actual": TARGET_PREFIX}
        fit_labels_df = unpivot_horizons(
            fit_df, ["role"], forecaster.horizons, label_prefixes
        )
        predictions_df = forecaster.timeline(
            examples_df.filter(F.col("role") != FIT), ["role"]
        )
        combined_df = union_all([predictions_df, fit_labels_df, horizons_df])
        scores_df = combined_df.groupBy(F.lit(version).alias("version"), "horizon").agg(
            F.lit(len(forecaster.features)).alias("n_features"),
            F.count_if(is_fit).alias("n_fit"),
            F.count_if(is_validation).alias("n_valid"),
            F.count_if(is_test).alias("n_test"),
            F.avg(F.when(is_validation, abs_error)).alias("valid_mae"),
            F.avg(F.when(is_test, abs_error)).alias("test_mae"),
            F.min(F.when(is_fit, F.col("origin"))).alias("first_fitted"),
            F.max(F.when(is_fit, F.col("origin"))).alias("last_fitted"),
        )
        self._output.table("model_versions").upsert(
            scores_df, IdempotencyKey(f"{fingerprint}-{version}")
        )

    def scores(self) -> DataFrame:
        """Return scores per version and horizon, with ``is_promoted`` marking the current version."""
        is_promoted = F.col("version").eqNullSafe(self.promoted())
        return self._output.read("model_versions").withColumn(
            "is_promoted", is_promoted
        )

    def best(self) -> str | None:
        """Return the version with the lowest validation MAE, if any. Ties go to fewer features."""
        mean_mae = F.round(F.avg("valid_mae"), 6).alias("error")
        errors_df = (
            self.scores().groupBy("version", "n_features").agg(mean_mae).dropna()
        )
        return (errors_df.orderBy("error", "n_features", "version").first() or [None])[
            0
        ]

    def promoted(self) -> str | None:
        """Return the currently promoted version, if any."""
        return next(reversed(self._history()), None)

    def promote(self, version: str) -> None:
        """Make ``version`` the current version, leaving the other versions unchanged."""
        if version != self.promoted():
            self.load(version)
            self._record([*self._history(), version])

    def roll_back(self) -> None:
        """Revert the most recent promotion."""
        self._record(self._history()[:-1])

    def _history(self) -> list[str]:
        return (self._promotions.read().first() or [[]])[0]

    def _record(self, history: list[str]) -> None:
        history_df = self._output.spark.createDataFrame(
            [(history,)], self._promotions.schema
        )
        self._promotions.replace(history_df.coalesce(1))


@scratch_scope()
def compare_feeds(
    matrices: DailyMatrices,
    output: OutputStore,
    holdout: Holdout = Holdout(),
    settings: BoostSettings = BoostSettings(),
    problem: ForecastProblem = ForecastProblem(),
    versions: Mapping[str, tuple[str, ...]] = FEED_VERSIONS,
) -> DataFrame:
    """Register one model version per feed combination, promote the best and return all scores.

    Versions are trained and validated on the last cross-validation fold. The promoted version's
    test-period forecasts are written to ``promoted_forecasts``.
    """
    registry, examples_df = ModelRegistry(output), matrices.examples(holdout)
    is_train = F.col("split") == TRAIN
    last_fold = expanding_folds(examples_df.filter(is_train))[-1:]
    role = F.when(is_train, last_fold[0].role if last_fold else None).otherwise(TEST)
    examples_df = examples_df.withColumn("role", role)
    fingerprint = compute_run_fingerprint(
        matrices.run, holdout, settings, problem, versions
    )

    def train_version(version: str) -> None:
        features = tuple(
            name for name in problem.features if name.startswith(versions[version])
        )
        registry.train(
            version,
            fingerprint,
            examples_df,
            settings,
            replace(problem, features=features),
        )

    run_concurrently(
        output.spark, *(partial(train_version, version) for version in versions)
    )
    for version in versions:
        registry.register(version, fingerprint, examples_df)
    if best_version := registry.best():
        registry.promote(best_version)
        build_forecasts = partial(
            registry.load(best_version).timeline,
            examples_df.filter(~is_train),
            problem.keys,
        )
        output.stage("promoted_forecasts", fingerprint, build_forecasts)
    return registry.scores().drop("first_fitted", "last_fitted")
