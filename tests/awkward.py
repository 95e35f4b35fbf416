"""Generators for a small synthetic test warehouse with a high rate of edge cases.

The data is skewed: one account holds a third of the rows. Timestamps are coarse-grained, so they produce
ties and fall exactly on cutoffs, lateness thresholds and session gap boundaries.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.sources import warehouse
from holdfast.sources.csv_logs import CSV_HEADER

ODD_KEYS = [
    "",
    " ",
    "u1",
    " U1",
    "U1 ",
    "Ü1",
    "\U0001f600",
    "\uff21",
    "a,b",
    'say "hi"',
    "end\\",
    "x" * 2000,
]
USERS = [f"U{number}" for number in range(150)] + ODD_KEYS
SCHEMAS = {
    "usage_log": warehouse.USAGE_LOG_SCHEMA,
    "scoring_log": warehouse.SCORING_LOG_SCHEMA,
    "log_lines": warehouse.LINES_SCHEMA,
    "label_notices": warehouse.NOTICES_SCHEMA,
    "score_history": warehouse.SCORES_SCHEMA,
    "deployed_forest": warehouse.NODES_SCHEMA,
}


def _maybe_edge_case(rng: random.Random, probability: float, edge_cases: list, default):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_user_id(rng: random.Random) -> str | None:
    return _maybe_edge_case(rng, 0.37, ["GATEWAY"] * 9 + [None], rng.choice(USERS))


def _random_measure(rng: random.Random) -> float | None:
    value = _maybe_edge_case(
        rng,
        0.25,
        [None, None, math.nan, 0.0, -0.0, -3.5, 65535.0],
        rng.randint(1, 400) / 10,
    )
    return _maybe_edge_case(rng, 0.012, [math.inf, -math.inf], value)


def _generate_events(rng: random.Random, count: int) -> list[tuple]:
    # 02:30 on 10 March does not exist in the test session's time zone (DST gap).
    edge_times = [
        None,
        datetime(2000, 1, 1),
        datetime(2030, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 500),
    ]
    rows = [
        (
            "U3",
            datetime(2024, 3, 10, 2, 30),
            1.0,
            2.0,
            1,
            0,
            datetime(2024, 3, 10, 2, 45),
        )
    ]
    rows += [("ALL_NULL", None, None, None, None, None, datetime(2024, 2, 2))] * 2
    rows += [(None, None, None, None, None, None, datetime(2024, 2, 2))]
    rows += [
        ("MINUS", datetime(2024, month, 5), 1.0, None, -1, -1, datetime(2024, 6, 5))
        for month in (5, 6)
    ]
    while len(rows) < count:
        event_time = datetime(2024, 1, 1) + timedelta(hours=12 * rng.randrange(370))
        delay_hours = _maybe_edge_case(rng, 0.3, [72, -72, 73, -73, 900], 0)
        received_at = event_time + timedelta(hours=delay_hours)
        event_time += timedelta(
            microseconds=_maybe_edge_case(rng, 0.2, [-1, 1, 5_400_000_000], 0)
        )
        flag = _maybe_edge_case(rng, 0.45, [1, 1, 1, 1, 2, -1, None], 0)
        label = _maybe_edge_case(rng, 0.12, [None] * 10 + [1] * 10 + [9, -1], 0)
        row = (
            _random_user_id(rng),
            _maybe_edge_case(rng, 0.04, edge_times, event_time),
            _random_measure(rng),
            _random_measure(rng),
            flag,
            label,
        )
        for offset_hours in _maybe_edge_case(
            rng, 0.1, [(0, 0), (0, 48), (0, 0, 144, 2000)], (0,)
        ):
            rows.append((*row, received_at + timedelta(hours=offset_hours)))
    return rows


def _random_csv_line(rng: random.Random) -> str:
    """Generate a CSV line that is often deliberately malformed."""
    timestamp = f"2024-07-{rng.randint(1, 30):02}{rng.choice(' T')}09:15:00{rng.choice(['', '', '.123456'])}"
    edge_numbers = ["", "NaN", "-2.5", "n/a", "3,5", "12 min", "7"]
    fields = [
        _random_user_id(rng) or "",
        _maybe_edge_case(rng, 0.1, ["", "unknown", "2024-07-45 10:00:00"], timestamp),
    ]
    for _ in range(2):
        fields.append(
            _maybe_edge_case(
                rng,
                0.01,
                ["Inf", "-Inf"],
                _maybe_edge_case(rng, 0.2, edge_numbers, f"{rng.random() * 90:.2f}"),
            )
        )
    fields += [
        _maybe_edge_case(
            rng, 0.3, ["1", "1", "1", "", "1.0", "yes", "-1", "3000000000"], "0"
        )
        for _ in range(2)
    ]
    fields = (fields + ["", "extra, text"])[
        : _maybe_edge_case(rng, 0.12, [1, 2, 5, 7, 8], 6)
    ]
    quoted_fields = [
        (
            '"' + field.replace('"', '""') + '"'
            if rng.random() < 0.1 or set(field) & set(',"')
            else field
        )
        for field in fields
    ]
    return _maybe_edge_case(
        rng, 0.05, ["", "  ", ",,,,,", CSV_HEADER], ",".join(quoted_fields)
    )


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    files = {
        "big.csv": (CSV_HEADER, 500),
        "_odd name+50%=ü:*.csv": (CSV_HEADER, 150),
        "007": (CSV_HEADER, 100),
        "renamed.csv": ("a,b,c,d,e,f", 60),
        "header_only.csv": (CSV_HEADER, 0),
    }
    return [
        (file_name, line_no, text)
        for file_name, (header, num_rows) in files.items()
        for line_no, text in enumerate(
            [header] + [_random_csv_line(rng) for _ in range(num_rows)], start=1
        )
    ]


def _generate_notices(rng: random.Random) -> list[tuple]:
    rows = []
    for notice_id in rng.sample(range(1000), 400):
        decided_at = datetime(2024, 2, 1) + timedelta(days=20 * rng.randrange(4))
        user_id = _maybe_edge_case(rng, 0.03, ["STRANGER"], _random_user_id(rng))
        received_at = decided_at + timedelta(days=rng.randrange(45))
        row = (
            notice_id,
            user_id,
            rng.choice([0, 0, 0, 1, 1, 9, None]),
            _maybe_edge_case(rng, 0.05, [None], decided_at),
            received_at,
        )
        rows += [row] * _maybe_edge_case(rng, 0.1, [2], 1)
    return rows


def _scores(rng: random.Random) -> list[tuple]:
    rows = [
        ("U1", "lonely", date(2024, 2, 15), 0.5, 0),
        ("U2", "broken", date(2024, 9, 1), math.nan, 1),
    ]
    rows += [
        ("U1", "tiny", date(2024, 2, 15), score, label)
        for score, label in [(0.2, 0), (0.9, 1), (0.2, 0)]
    ]
    for scorer, steps, months in [
        ("coarse", 10, (1, 2, 4)),
        ("Fine", 10**9, (2, 3, 4)),
        ("fine", 200, (2, 4, 7)),
    ]:
        for month in months:
            for _ in range(160):
                score = rng.randint(0, steps) / steps
                label = _maybe_edge_case(
                    rng, 0.06, [None, 9], int(month == 7 or rng.random() < score * 0.6)
                )
                score = _maybe_edge_case(
                    rng, 0.12, [None, math.nan, -0.1, 1.5, 0.0, -0.0, 0.5, 1.0], score
                )
                row = (
                    _random_user_id(rng) or "STRANGER",
                    scorer,
                    date(2024, month, 15),
                    score,
                    label,
                )
                rows += [row] * _maybe_edge_case(rng, 0.03, [2, 2, 60], 1)
    return rows


def _generate_nodes(rng: random.Random) -> list[tuple]:
    rows = []
    unvisited = [(tree, 1) for tree in range(7)]
    while unvisited:
        tree, node = unvisited.pop()
        is_leaf = tree == 3 or node >= 32 or (node > 1 and rng.random() < 0.25)
        feature = rng.randrange(3)
        threshold = rng.choice(
            [0.0, 1.0, 2.0, 4.0] if feature == 2 else [0.0, 9.5, 15.0, 90.0, 200.0]
        )
        split = (-1, 0.0) if is_leaf else (feature, threshold)
        rows.append(
            (tree, node, is_leaf, *split, rng.randint(1, 97), rng.randint(0, 97))
        )
        if not is_leaf:
            unvisited += [(tree, 2 * node), (tree, 2 * node + 1)]
    return rows


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows for all six tables, in random order."""
    rng = random.Random(seed)
    tables = {
        "usage_log": _generate_events(rng, 3000),
        "scoring_log": [row[:5] + row[6:] for row in _generate_events(rng, 1200)],
        "log_lines": _generate_csv_lines(rng),
        "label_notices": _generate_notices(rng),
        "score_history": _scores(rng),
        "deployed_forest": _generate_nodes(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def write_warehouse(folder: Path, **tables: list[tuple]) -> str:
    """Write the given rows as Parquet warehouse tables. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        arrow_schema = to_arrow_schema(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        records = [dict(zip(arrow_schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema),
            warehouse.table_path(folder, name),
        )
    return str(folder)
