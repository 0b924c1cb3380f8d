"""Builders for small test inputs. All prices, locations and documents are synthetic."""

import json
from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridcast.sources.tables import SCHEMAS

RIGA = "Europe/Riga"


def utc(text, hours=0):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc) + timedelta(
        hours=hours
    )


def midnight(day, days=0):
    local = datetime.combine(
        date.fromisoformat(day) + timedelta(days), time(), ZoneInfo(RIGA)
    )
    return local.astimezone(timezone.utc)


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples. ``schema`` is an input table name or a DDL string."""
    if schema in SCHEMAS:
        schema = ", ".join(f"{name} {dtype}" for name, dtype in SCHEMAS[schema].items())
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, StructType.fromDDL(schema))


def sorted_tuples(df, *columns):
    """Collect rows as tuples in ascending order, nulls first. Timestamps stay timezone-aware."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def column(df, name, order_by="ts"):
    return df.select(order_by, name).toArrow().sort_by(order_by)[name].to_pylist()


def price_line(wall, up, down, market=1, area="north", received="2024-09-20"):
    return market, area, wall, wall, up, down, utc(received)


def xml_period(start, amounts, resolution="PT60M"):
    """Build a Period element with one point per amount, omitting positions whose amount is None."""
    points = "".join(
        f"<Point><position>{position}</position><price.amount>{amount}</price.amount></Point>"
        for position, amount in enumerate(amounts, 1)
        if amount is not None
    )
    resolution_xml = (
        "" if resolution is None else f"<resolution>{resolution}</resolution>"
    )
    return f"<Period><timeInterval><start>{start}</start></timeInterval>{resolution_xml}{points}</Period>"


def xml_document(*periods, head=""):
    return f'<Prices xmlns="urn:example"><TimeSeries>{head}{"".join(periods)}</TimeSeries></Prices>'


def dayahead_doc(
    doc_id, amounts, start="2024-08-31T21:00Z", batch=0, eic="Z1", fetched="2024-09-01"
):
    return doc_id, eic, batch, utc(fetched), xml_document(xml_period(start, amounts))


def weather_doc(doc_id, point_id, temperatures, day="2024-09-01"):
    """Build a weather response row for one day from a mapping of time of day to temperature."""
    times = [f"{day}T{time_of_day}" for time_of_day in temperatures]
    payload = {"hourly": {"time": times, "temperature_2m": list(temperatures.values())}}
    return doc_id, point_id, ["temperature_2m"], utc(day), json.dumps(payload)


def synthetic_examples(n_markets=4, n_days=150, seed=0):
    """Generate examples through September 2024, with labels derived from ``signal`` and ``patchy``."""
    rng = np.random.default_rng(seed)
    origins = [midnight("2024-09-30", -days_back) for days_back in range(n_days)]
    examples = pd.DataFrame(
        [(market, origin) for market in range(n_markets) for origin in origins],
        columns=["market_id", "origin"],
    )
    size = len(examples)
    examples["signal"] = rng.uniform(-3, 3, size)
    examples["noise"] = rng.normal(size=size)
    examples["patchy"] = np.where(rng.random(size) < 0.3, np.nan, rng.normal(size=size))
    examples["constant"] = 1.0
    examples["absent"] = np.nan
    examples["target_0"] = 50 + 10 * examples.signal + rng.normal(size=size)
    examples["target_5"] = 30 * examples.patchy.isna() + rng.normal(size=size)
    examples.loc[rng.random(size) < 0.1, "target_5"] = np.nan
    examples["target_9"] = np.nan
    return examples


def from_pandas(spark, pdf):
    """Convert a pandas DataFrame to a Spark DataFrame, mapping NaN to null."""
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))
