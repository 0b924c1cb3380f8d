"""Select additional price lags by training-period autocorrelation and forecast with them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.features import PRICE_PREFIX
from gridcast.jobs.forecast import export_importances, train_models
from gridcast.jobs.output import OutputStore, compute_run_fingerprint
from gridcast.jobs.prepare import prepare_matrices, write_price_hours
from gridcast.models.forecaster import ForecastProblem
from gridcast.models.settings import BoostSettings
from gridcast.operators.splits import held_out_rows
from gridcast.plans.examples import join_features_and_targets
from gridcast.plans.profiles import autocorrelation
from gridcast.settings import MARKET, Holdout, PreparationSettings
from gridcast.sources.storage import scratch_scope
from gridcast.sources.tables import InputTables


def score_lags(
    hourly_df: DataFrame, windows_df: DataFrame, holdout: Holdout = Holdout()
) -> DataFrame:
    """Return the mean training-period autocorrelation per ``lag_hours``, weighted by pair count."""
    train_df = hourly_df.filter(F.col("ts").between(*holdout.train_bounds))
    weight = F.when(F.col("correlation").isNotNull(), F.col("n_pairs"))
    score = F.round(
        F.try_divide(F.sum(weight * F.col("correlation")), F.sum(weight)), 6
    )
    autocorrelation_df = autocorrelation(train_df, windows_df, MARKET, holdout.tz)
    return autocorrelation_df.groupBy("lag_hours").agg(score.alias("score"))


def select_best_lags(
    scores_df: DataFrame, known: tuple[int, ...], count: int
) -> list[int]:
    """Return the top ``count`` lags not in ``known``, ascending. Ties go to the shorter lag."""
    candidates_df = scores_df.dropna().filter(~F.col("lag_hours").isin(*known))
    return sorted(
        row.lag_hours
        for row in candidates_df.orderBy(F.desc("score"), "lag_hours").take(count)
    )


@scratch_scope()
def forecast_with_chosen_lags(
    tables: InputTables,
    output: OutputStore,
    count: int = 5,
    preparation: PreparationSettings = PreparationSettings(),
    holdout: Holdout = Holdout(),
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Add the top ``count`` new price lags as features, train models and forecast the test period.

    Writes ``lag_scores``, the extended matrices, ``models``, unscaled ``importances_csv`` and
    ``forecasts``. Each forecast row lists the selected lags in ``lags`` and their feature values in
    ``chosen_1``, ``chosen_2`` and so on.
    """
    hourly_df = write_price_hours(tables, output, preparation)
    history_config = preparation.price_history
    scores_df = output.table("lag_scores").replace(
        score_lags(hourly_df, tables["markets"], holdout)
    )
    lags = select_best_lags(scores_df, history_config.lags, count)
    extended_settings = replace(
        preparation,
        price_history=replace(history_config, lags=(*history_config.lags, *lags)),
    )
    matrices = prepare_matrices(tables, output, extended_settings)
    problem = ForecastProblem(matrices.feature_names, preparation.horizons)
    forecaster = train_models(matrices, output, holdout, settings, problem)
    fingerprint = compute_run_fingerprint(matrices.run, holdout, settings, count)
    export_importances(forecaster, output, fingerprint, scaled=False)

    def build_forecasts() -> DataFrame:
        lag_values = [F.col(f"{PRICE_PREFIX}lag_{lag}") for lag in lags]
        lag_values += [F.lit(None).cast("double")] * (count - len(lags))
        lag_cols = {f"chosen_{i}": value for i, value in enumerate(lag_values, 1)}
        lag_cols = {"lags": F.lit(",".join(map(str, lags))), **lag_cols}
        examples_df = join_features_and_targets(matrices.features, matrices.targets)
        test_df = held_out_rows(examples_df, holdout).withColumns(lag_cols)
        predictions_df = forecaster.timeline(test_df, [*MARKET, *lag_cols])
        return predictions_df.select(
            *problem.row_key, "horizon", *lag_cols, "actual", "yhat"
        )

    return output.stage("forecasts", fingerprint, build_forecasts)
