"""Copies of the input tables with edge cases that the data contract allows but could break a query.

All added rows, including the corrupted text, are synthetic test data.
"""

import random
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

from gridcast.features import FEATURES, TARGETS
from gridcast.sources.tables import SCHEMAS
from tests.builders import dayahead_doc, midnight, price_line, utc, weather_doc
from tests.random_markets import generate_random_market_rows

NAN, INF = float("nan"), float("inf")

INVALID_CELL_VALUES = {
    "price_rows": dict.fromkeys(
        ["area", "datetime_from", "upward", "downward"], [None, ""]
    ),
    "events": {"event_type": [None, "View"], "ts": [None], "value": [None, NAN, INF]},
    "daily_features": dict.fromkeys(FEATURES[:9] + FEATURES[12:], [None, NAN, -INF]),
    "daily_targets": dict.fromkeys(TARGETS, [None, NAN, INF]),
}

HEADER = "datetime_from;datetime_to;area;Upward;Downward\n"
EDGE_CASE_ROWS = {
    "markets": [
        # More than a year of sparse observations, with gaps that span many time blocks.
        (71, date(2023, 6, 1), date(2024, 10, 27)),
        (72, date(2024, 3, 30), date(2024, 4, 2)),
        (73, date(2024, 5, 2), date(2024, 5, 1)),
        (74, date(2024, 9, 1), date(2024, 9, 12)),
    ],
    "market_areas": [
        ("sparse", 71, "Z1"),
        ("Sparse", 71, "Z1"),
        ("spring", 72, "Z2"),
        ("orphan", 79, "Z1"),
        ("zoneless", 72, None),
    ],
    "weather_points": [
        (701, "sparse", 57.0, 24.0, 3.0),
        (702, "sparse", 57.0, 24.0, -1.0),
        (703, "sparse", 58.0, 25.0, 1.0),
        (704, "spring", 56.0, 21.0, NAN),
        (705, "zoneless", 56.0, 21.0, INF),
        (706, "zoneless", 56.5, 21.0, 1.0),
        (707, "nowhere", 0.0, 0.0, None),
    ],
    "price_rows": [
        price_line("2023-05-31 23:00", "999", "999", 71, "sparse", "2023-06-03"),
        price_line("2023-06-02 5:15", "10", "10", 71, "sparse", "2023-06-02 21:00"),
        price_line("2023-06-02 5:30", None, "30", 71, "sparse", "2023-06-09"),
        price_line("2024-02-01 1:00", "1e2", "70,5", 71, "sparse", "2024-09-16"),
        price_line("2024-10-27 2:59", "5 000", "5 000", 71, "sparse", "2024-09-01"),
        price_line("2024-10-27 3:00", "1", "1", 71, "sparse"),
        price_line("2024-3-30 23:0", "7", "8", 72, "spring", "2024-03-30"),
        price_line("2024-03-31 3:30", "1", "2", 72, "spring", "2024-03-31 12:00"),
        price_line("2024-03-31 24:00", "1d", "Infinity", 72, "spring"),
        price_line("2024-02-30 1:00", "1e999", "0x1p3", 72, "spring"),
    ],
    "price_files": [
        (701, 72, utc("2024-04-05"), HEADER + "2024-03-31 4:00;;spring;;\n"),
        (
            702,
            72,
            utc("2024-04-04"),
            HEADER + "2024-03-31 4:00;;spring;5;6\n\n \n;;;;;;;x",
        ),
        (703, 72, utc("2024-04-04"), "\ufeff\r\nonly a second line"),
        (704, 72, utc("2024-04-04"), "a,b;c"),
    ],
    "dayahead_docs": [
        dayahead_doc(701, [1, None, 3], "2023-06-01T00:00Z", fetched="2024-09-20"),
        dayahead_doc(702, [9, 9, 9, 9], "2023-06-01T00:00Z", batch=1),
        dayahead_doc(703, [50, "n/a"], "2024-10-26T00:00Z"),
        dayahead_doc(704, [4, 5, 6], "2024-03-30T10:30Z", eic="Z2"),
        dayahead_doc(705, [4, 5, 6], eic="z1"),
    ],
    "weather_docs": [
        weather_doc(701, 701, {"00:00": 1, "02:00": "3"}, "2023-06-01"),
        weather_doc(702, 701, {"00:00": 20}, "2023-11-01"),
        weather_doc(703, 702, {"00:00": 2, "01:00": 4, "02:00": True}, "2023-06-01"),
        weather_doc(704, 703, {"01:00": 6}, "2023-06-01"),
        weather_doc(705, 704, {"09:30": 1, "10:00": 2, "11:30": 3}, "2024-03-30"),
        weather_doc(706, 707, {"00:00": None}),
        weather_doc(707, 705, {}),
    ],
}


def write_edge_case_tables(source_dir, target_dir, n_random_markets=40):
    random_rows = generate_random_market_rows(n_random_markets)
    for name, schema in SCHEMAS.items():
        table = pq.read_table(source_dir / f"{name}.parquet", columns=list(schema))
        rows = table.to_pylist()
        if name.startswith("daily_"):
            rows += _dst_transition_rows(rows)
        if name in INVALID_CELL_VALUES:
            rows = [_corrupt_row(row, INVALID_CELL_VALUES[name]) for row in rows]
            rows += rows[::17]
        rows += [
            dict(zip(schema, row))
            for row in EDGE_CASE_ROWS.get(name, []) + random_rows[name]
        ]
        random.Random(name).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def _corrupt_row(row, invalid_values):
    # Seed from the row's contents so that duplicate rows stay identical.
    rng = random.Random(repr(row))
    return row | {
        name: rng.choice(values)
        for name, values in invalid_values.items()
        if rng.random() < 0.02
    }


def _dst_transition_rows(rows):
    start_dates = ("2023-08-30", "2023-10-28", "2024-03-30")
    origins = [midnight(day, n) for day in start_dates for n in range(4)]
    return [
        row | {"market_id": 77, "origin": origin} for row, origin in zip(rows, origins)
    ]
