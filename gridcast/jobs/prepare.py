"""Build the daily feature and target matrices from the three raw feeds."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from gridcast import features
from gridcast.jobs import ingest
from gridcast.jobs.output import OutputStore, compute_run_fingerprint
from gridcast.operators.frames import run_concurrently, sort_series, union_all
from gridcast.operators.splits import with_history_window, with_split
from gridcast.plans import dataset, prices
from gridcast.plans.examples import unpivot_matrix, join_features_and_targets
from gridcast.settings import MARKET, Holdout, PreparationSettings
from gridcast.sources.matrix_csv import read_matrix, write_matrix
from gridcast.sources.storage import content_fingerprint, materialize, scratch_scope
from gridcast.sources.tables import InputTables

RAW_TABLES = (
    "markets",
    "market_areas",
    "dayahead_docs",
    "weather_docs",
    "weather_points",
    "weather_variables",
)


@dataclass(frozen=True)
class DailyMatrices:
    """The stored daily matrices and the fingerprint of the ``run`` that produced them."""

    features: DataFrame
    targets: DataFrame
    run: str

    @classmethod
    def of(cls, tables: InputTables) -> DailyMatrices:
        """Load precomputed matrices from the input tables."""
        table_names = ("daily_features", "daily_targets")
        return cls(
            *(tables[name] for name in table_names),
            compute_run_fingerprint(tables.stamps(*table_names)),
        )

    @classmethod
    def prepared_in(cls, output: OutputStore) -> DailyMatrices:
        """Load the latest matrices that :func:`prepare_matrices` wrote to ``output``."""
        tables = [output.table(name) for name in ("daily_features", "daily_targets")]
        fingerprint = compute_run_fingerprint(
            [table.versions()[-1:] for table in tables]
        )
        return cls(*(table.read() for table in tables), fingerprint)

    @classmethod
    def from_csv(
        cls, spark: SparkSession, features_csv: str, targets_csv: str
    ) -> DailyMatrices:
        """Load matrices from CSV files or folders, such as those from :func:`export_matrices`."""
        return cls(
            read_matrix(spark, features_csv),
            read_matrix(spark, targets_csv),
            compute_run_fingerprint(
                content_fingerprint(spark, features_csv),
                content_fingerprint(spark, targets_csv),
            ),
        )

    @property
    def feature_names(self) -> tuple[str, ...]:
        return tuple(
            name for name in self.features.columns if name not in (*MARKET, "origin")
        )

    def cells(self) -> DataFrame:
        """Unpivot both matrices to one ``value`` per market, origin and ``column_name``."""
        return union_all(
            unpivot_matrix(matrix_df) for matrix_df in (self.features, self.targets)
        )

    def examples(self, holdout: Holdout = Holdout()) -> DataFrame:
        """Return train and test examples with their ``split``, materialized so the join runs once."""
        joined_df = join_features_and_targets(self.features, self.targets)
        return materialize(with_split(joined_df, holdout), "examples")


@scratch_scope()
def prepare_matrices(
    tables: InputTables,
    output: OutputStore,
    settings: PreparationSettings = PreparationSettings(),
    history: tuple[Holdout, int] | None = None,
    price_feed: str = "price_rows",
) -> DailyMatrices:
    """Write ``daily_features`` and ``daily_targets`` with one row per market and local midnight.

    Also writes the day-ahead and weather tables, ``spread_breaches`` and all quarantine tables.
    Skips the computation if the output already has matrices from the same inputs and settings.

    Args:
        history: A test period and the number of preceding years to prepare. Overrides the date
            ranges in ``markets``.
        price_feed: The balancing price table, either ``price_rows`` or ``price_files``.
    """
    fingerprint = compute_run_fingerprint(
        tables.stamps(price_feed, *RAW_TABLES), settings, history
    )

    @cache
    def build_daily_dataset() -> DataFrame:
        windows_df = (
            with_history_window(tables["markets"], *history)
            if history
            else tables["markets"]
        )
        feeds = _load_feeds(tables, output, settings, price_feed)
        daily_df = dataset.build_dataset_from_stored_feeds(
            feeds, windows_df, MARKET, settings
        )
        return materialize(daily_df, "daily-dataset")

    def stage_matrix(name: str, *columns: str) -> DataFrame:
        return output.stage(
            name,
            fingerprint,
            lambda: build_daily_dataset().select(*MARKET, "origin", *columns),
        )

    return DailyMatrices(
        stage_matrix("daily_features", *features.feature_names(settings)),
        stage_matrix("daily_targets", *features.horizon_targets(settings.horizons)),
        fingerprint,
    )


def export_matrices(
    matrices: DailyMatrices, output: OutputStore, tz: str
) -> tuple[str, str]:
    """Write both matrices as CSV and return their folder paths."""

    def export_csv(name: str, matrix_df: DataFrame) -> str:
        sorted_df = sort_series(matrix_df, *MARKET, "origin")
        return output.export(
            name, matrices.run, lambda folder: write_matrix(sorted_df, folder, tz)
        )

    return export_csv("features_csv", matrices.features), export_csv(
        "targets_csv", matrices.targets
    )


def write_price_hours(
    tables: InputTables,
    output: OutputStore,
    settings: PreparationSettings,
    price_feed: str = "price_rows",
) -> DataFrame:
    """Write the hourly price median and range to ``price_hours``, and quarantine invalid input."""

    def load_valid_prices() -> DataFrame:
        if price_feed == "price_files":
            return ingest.load_price_files(tables[price_feed], output, settings)
        parsed_df = prices.parse_price_lines(
            tables[price_feed], MARKET, settings.tz, details=False
        )
        valid_df, _ = run_concurrently(
            output.spark,
            lambda: prices.price_lines(parsed_df),
            lambda: output.table("quarantined_price_rows").replace(
                prices.unparseable_lines(parsed_df)
            ),
        )
        return valid_df

    fingerprint = compute_run_fingerprint(tables.stamps(price_feed), settings.tz)
    return output.stage(
        "price_hours",
        fingerprint,
        lambda: prices.hourly_prices_from_stored_lines(load_valid_prices()),
    )


def _load_feeds(
    tables: InputTables,
    output: OutputStore,
    settings: PreparationSettings,
    price_feed: str,
) -> dataset.InputFeeds:
    def load_hourly_prices() -> DataFrame:
        hourly_df = write_price_hours(tables, output, settings, price_feed)
        breaches_df = prices.spread_breaches(hourly_df, settings.spread_tolerance)
        output.table("spread_breaches").replace(breaches_df)
        return hourly_df

    feed_dfs = run_concurrently(
        output.spark,
        load_hourly_prices,
        lambda: ingest.load_dayahead(
            tables["dayahead_docs"], tables["market_areas"], output
        ),
        lambda: ingest.load_weather(tables, output, settings),
    )
    return dataset.InputFeeds(*feed_dfs)
