"""Generate small synthetic markets with sparse, late and off-hour data around edge-case dates."""

import random
from collections import defaultdict
from datetime import date, timedelta

from tests.builders import dayahead_doc, price_line, utc, weather_doc

# Dates just before each DST transition, a time block boundary, and the initial load.
START_DATES = (
    date(2024, 3, 29),
    date(2024, 10, 25),
    date(2024, 7, 2),
    date(2024, 9, 12),
)


def generate_random_market_rows(n_markets, seed=0):
    """Return random rows for each input table, keyed by table name."""
    rng, rows = random.Random(seed), defaultdict(list)
    for market_id in range(50_000, 50_000 + n_markets):
        start = rng.choice(START_DATES)
        days = [start + timedelta(offset) for offset in range(-1, 5)]
        rows["markets"].append(
            (market_id, start, start + timedelta(rng.choice([0, 2, 3, 10])))
        )
        for area in (f"area {market_id} {n}" for n in range(rng.randint(1, 2))):
            rows["market_areas"].append((area, market_id, f"zone {market_id}"))
            rows["price_rows"] += _generate_price_lines(rng, market_id, area, days)
            _add_weather(rng, rows, area, days)
        for _ in range(rng.randint(0, 4)):
            amounts = rng.choices([1, 2, 30, None, "n/a"], k=rng.randint(1, 40))
            period_start = f"{rng.choice(days)}T{_random_time_of_day(rng)}Z"
            fetched_at = rng.choice(["2024-09-14", "2024-09-15"])
            doc_id = 50_000 + len(rows["dayahead_docs"])
            batch = rng.randint(0, 1)
            document = dayahead_doc(
                doc_id, amounts, period_start, batch, f"zone {market_id}", fetched_at
            )
            rows["dayahead_docs"].append(document)
    return rows


def _random_time_of_day(rng):
    return f"{rng.randrange(24):02d}:{rng.choice(['00'] * 5 + ['30'])}"


def _generate_price_lines(rng, market_id, area, days):
    for _ in range(rng.choice([0, 2, 10, 60])):
        day = rng.choice(days)
        price = str(rng.randint(-9, 99))
        price_pair = rng.choices(
            [(price, price), (None, price), (price, None), (price, "5")], [12, 6, 3, 1]
        )[0]
        received_at = utc(str(day), rng.choice([-30, 21, 22, 23, 45, 70, 9000]))
        local_time = f"{day} {_random_time_of_day(rng)}"
        yield price_line(
            local_time, *price_pair, market_id, area, f"{received_at:%Y-%m-%d %H:%M}"
        )


def _add_weather(rng, rows, area, days):
    has_weights = rng.random() < 0.5
    for _ in range(rng.randint(0, 3)):
        point_id = 50_000 + len(rows["weather_points"])
        weight = rng.choice([-1.0, 0.0, 1.0, 2.0]) if has_weights else None
        rows["weather_points"].append(
            (point_id, area, rng.choice([57.0, 57.3]), 24.0, weight)
        )
        for _ in range(rng.randint(0, 3)):
            readings = {
                _random_time_of_day(rng): rng.choice([None, 1, 4.5, -7])
                for _ in range(6)
            }
            doc_id = 50_000 + len(rows["weather_docs"])
            *leading_fields, _, payload = weather_doc(
                doc_id, point_id, readings, str(rng.choice(days))
            )
            rows["weather_docs"].append(
                (*leading_fields, utc("2024-01-01", rng.randrange(9000)), payload)
            )
