"""Command-line interface: ``python -m gridcast <job> --input FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gridcast.jobs import forecast, ingest, prepare, refresh
from gridcast.jobs.output import OutputStore, compute_run_fingerprint
from gridcast.models.forecaster import BoostedForecaster, ForecastProblem
from gridcast.models.settings import DEFAULT_GRID, BoostSettings, RandomSearch
from gridcast.operators.scoring import DEFAULT_METRICS, METRICS
from gridcast.queries.catalog import QUERIES
from gridcast.session import build_session
from gridcast.settings import HistoryFeatureConfig, Holdout, PreparationSettings
from gridcast.sources import price_csv
from gridcast.sources.landing import LANDED_FEEDS, LandedTables
from gridcast.sources.tables import InputTables
from gridcast.sources.versioned import VersionedTable

Job = Callable[[argparse.Namespace, InputTables, OutputStore], DataFrame]

_FEEDS = ("price", "dayahead", "weather")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected job and print the first rows of its result."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = spark or build_session(master=options.master)
    result_df = options.job(
        options, InputTables(spark, options.input), OutputStore(spark, options.output)
    )
    result_df.show(options.show)


def _run_prepare(
    options: argparse.Namespace, tables: InputTables, output: OutputStore
) -> DataFrame:
    """Build the daily feature and target matrices from the raw feeds."""
    history = (
        (_build_holdout(options), options.history_years)
        if options.history_years
        else None
    )
    feed_folders = {
        feed: getattr(options, feed) for feed in LANDED_FEEDS if getattr(options, feed)
    }
    tables = LandedTables(tables.spark, tables.folder, feed_folders)
    price_feed = "price_files" if options.price_files else "price_rows"
    matrices = prepare.prepare_matrices(
        tables, output, _build_preparation_settings(options), history, price_feed
    )
    if options.csv:
        print(*prepare.export_matrices(matrices, output, options.tz), sep="\n")
    return matrices.targets


def _run_refresh(
    options: argparse.Namespace, tables: InputTables, output: OutputStore
) -> DataFrame:
    """Merge data that arrived in a time range into the stored matrices and list changed cells."""
    batch_label = refresh.take_in(
        tables,
        output,
        options.since,
        options.until,
        _build_preparation_settings(options),
    )
    return refresh.changed_cells(output, batch_label)


def _run_evaluate(
    options: argparse.Namespace, tables: InputTables, output: OutputStore
) -> DataFrame:
    """Tune and fit both strategies, score them on train and test, and export feature importances."""
    search = RandomSearch(
        options.grid, options.candidates, options.folds, options.seed, options.boost
    )
    matrices = _load_matrices(options, tables)
    problem = ForecastProblem(matrices.feature_names, tuple(options.horizons))
    tuning_run = forecast.TuningRun(
        matrices, output, _build_holdout(options), search, problem
    )
    scores_df = forecast.evaluate_strategies(
        tuning_run, options.metrics, scaled=not options.unscaled
    )
    return scores_df.orderBy("horizon", "strategy", "split")


def _run_train(
    options: argparse.Namespace, tables: InputTables, output: OutputStore
) -> DataFrame:
    """Train and save one model per horizon with fixed hyperparameters."""
    matrices = _load_matrices(options, tables)
    problem = ForecastProblem(matrices.feature_names, tuple(options.horizons))
    forecast.train_models(
        matrices, output, _build_holdout(options), options.boost, problem
    )
    return output.read("models").select("horizon", "n_train")


def _run_forecast(
    options: argparse.Namespace, tables: InputTables, output: OutputStore
) -> DataFrame:
    """Forecast from each market's latest origin using saved models."""
    models_table = VersionedTable(tables.spark, options.models)
    matrices = _load_matrices(options, tables)
    forecaster = BoostedForecaster.load(models_table)
    fingerprint = compute_run_fingerprint(matrices.run, models_table.versions()[-1])
    return forecast.issue_forecasts(forecaster, matrices.features, output, fingerprint)


def _run_pipeline(
    options: argparse.Namespace, tables: InputTables, output: OutputStore
) -> DataFrame:
    """Run end to end: prepare the raw feeds, train models and forecast the test period."""
    return forecast.forecast_from_feeds(
        tables,
        output,
        _build_preparation_settings(options),
        _build_holdout(options),
        options.boost,
    )


def _run_load_csv(
    options: argparse.Namespace, tables: InputTables, output: OutputStore
) -> DataFrame:
    """Load and clean one market's price exports from a CSV file, folder or glob."""
    files_df = price_csv.read_exports(tables.spark, options.input, options.market)
    return ingest.load_price_files(files_df, output, PreparationSettings(tz=options.tz))


def _run_query(
    options: argparse.Namespace, tables: InputTables, output: OutputStore
) -> DataFrame:
    """Run a named query and store its result alongside any intermediate outputs."""
    query_params = inspect.signature(QUERIES[options.name]).parameters
    if options.strict and "strict" not in query_params:
        raise SystemExit(f"{options.name} has no strict mode")
    optional_kwargs = {"strict": options.strict, "output": output}
    query_kwargs = {
        name: value for name, value in optional_kwargs.items() if name in query_params
    }
    result_df = QUERIES[options.name](tables.spark, tables.folder, **query_kwargs)
    return output.table(options.name).replace(result_df)


def _load_matrices(
    options: argparse.Namespace, tables: InputTables
) -> prepare.DailyMatrices:
    if options.csv_files:
        csv_paths = (f"{tables.folder}/{name}" for name in options.csv_files)
        return prepare.DailyMatrices.from_csv(tables.spark, *csv_paths)
    prepared_store = OutputStore(tables.spark, tables.folder)
    if prepared_store.table("daily_features").versions():
        return prepare.DailyMatrices.prepared_in(prepared_store)
    return prepare.DailyMatrices.of(tables)


def _build_preparation_settings(options: argparse.Namespace) -> PreparationSettings:
    return PreparationSettings(
        tz=options.tz,
        fill_limit=options.fill_limit,
        variables=tuple(options.variables),
        unweighted=options.unweighted,
        horizons=tuple(options.horizons),
        **{f"{feed}_history": _history(options, feed) for feed in _FEEDS},
    )


def _history(options: argparse.Namespace, feed: str) -> HistoryFeatureConfig:
    return HistoryFeatureConfig(
        *(
            tuple(getattr(options, f"{feed}_{field.name}"))
            for field in fields(HistoryFeatureConfig)
        )
    )


def _build_holdout(options: argparse.Namespace) -> Holdout:
    return Holdout(
        options.test_start, options.test_end, options.train_years, options.tz
    )


def _parse_boost_settings(text: str) -> BoostSettings:
    return BoostSettings(**json.loads(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gridcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    common_args, tz_args, period_args, feed_args, matrix_args, boost_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    preparation = PreparationSettings()
    holdout = Holdout()
    search = RandomSearch()

    common_args.add_argument(
        "--input", required=True, help="input tables, or the output of prepare"
    )
    common_args.add_argument(
        "--output", required=True, help="folder for the job's tables"
    )
    common_args.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    common_args.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
    tz_args.add_argument("--tz", default=preparation.tz, help="the markets' time zone")
    period_args.add_argument(
        "--test-start", type=date.fromisoformat, default=holdout.test_start
    )
    period_args.add_argument(
        "--test-end", type=date.fromisoformat, default=holdout.test_end
    )
    period_args.add_argument("--train-years", type=int, default=holdout.train_years)
    period_args.add_argument(
        "--horizons", type=int, nargs="+", default=preparation.horizons
    )
    feed_args.add_argument("--fill-limit", type=int, default=preparation.fill_limit)
    feed_args.add_argument("--variables", nargs="+", default=preparation.variables)
    feed_args.add_argument(
        "--unweighted", choices=["mean", "median"], default=preparation.unweighted
    )
    for feed in _FEEDS:
        for feature_type, hours in vars(
            getattr(preparation, f"{feed}_history")
        ).items():
            feed_args.add_argument(
                f"--{feed}-{feature_type}",
                type=int,
                nargs="*",
                default=hours,
                metavar="H",
            )
    matrix_args.add_argument(
        "--csv-files",
        nargs=2,
        metavar=("FEATURES", "TARGETS"),
        help="CSV matrices under --input",
    )
    boost_args.add_argument(
        "--boost",
        type=_parse_boost_settings,
        default=search.base,
        help='such as {"n_trees": 200}',
    )

    def add_command(
        name: str, job: Job, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common_args, *parents], help=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser

    subparser = add_command("prepare", _run_prepare, tz_args, period_args, feed_args)
    subparser.add_argument(
        "--history-years", type=int, help="prepare this long before the test period"
    )
    subparser.add_argument(
        "--csv", action="store_true", help="also write both matrices as CSV"
    )
    for feed, (_, partition_col, *_) in LANDED_FEEDS.items():
        subparser.add_argument(
            f"--{feed.replace('_', '-')}",
            help=f"folder of files under {partition_col}=<id>/",
        )
    subparser = add_command("refresh", _run_refresh, tz_args, period_args, feed_args)
    for flag in ("--since", "--until"):
        subparser.add_argument(
            flag, type=datetime.fromisoformat, help="arrival time, with its offset"
        )
    subparser = add_command(
        "evaluate", _run_evaluate, tz_args, period_args, matrix_args, boost_args
    )
    subparser.add_argument(
        "--grid", type=json.loads, default=DEFAULT_GRID, help="values by setting"
    )
    subparser.add_argument("--candidates", type=int, default=search.n_candidates)
    subparser.add_argument("--folds", type=int, default=search.n_folds)
    subparser.add_argument("--seed", type=int, default=search.seed)
    subparser.add_argument(
        "--metrics", nargs="+", choices=METRICS, default=DEFAULT_METRICS
    )
    subparser.add_argument(
        "--unscaled", action="store_true", help="export importances that add up to 1"
    )
    add_command("train", _run_train, tz_args, period_args, matrix_args, boost_args)
    add_command("issue", _run_forecast, matrix_args).add_argument(
        "--models", required=True, help="a saved table"
    )
    add_command("run", _run_pipeline, tz_args, period_args, feed_args, boost_args)
    add_command("load-csv", _run_load_csv, tz_args).add_argument(
        "--market", type=int, default=0
    )
    subparser = add_command("query", _run_query)
    subparser.add_argument("name", choices=sorted(QUERIES), metavar="name")
    subparser.add_argument(
        "--strict", action="store_true", help="make a check fail on any reject"
    )
    return parser
