"""Edge-case rows for every input table. All data, including the malformed text, is synthetic."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
LOWEST, HIGHEST = -(2**63), 2**63 - 1
NOON = datetime(2024, 5, 10, 12, tzinfo=UTC)
DAY = date(2024, 5, 10)
TICK = timedelta(microseconds=1)
WEEK = timedelta(days=7)

# These sort differently by code point than by UTF-16 code unit, and two differ only in Unicode normalization form.
EDGE_CASE_ITEMS = ["～", "\U0001f381", "café", "café", "x_1", "y:2"]


def _cells(*cells):
    return [cell and {"col_id": cell[0], "weight": cell[1]} for cell in cells]


EDGE_CASE_ROWS = {
    "preferences": [
        (None, 1, 3.0, NOON, DAY),
        (1, None, 3.0, NOON, DAY),
        (1, 1, NAN, None, DAY),
        (1, 2, -INF, NOON, DAY),
        (1, LOWEST, None, NOON + timedelta(seconds=600), DAY),
        (1, HIGHEST, -1.0, NOON + timedelta(seconds=1200) + TICK, DAY),
        (1, 3, 4.0, NOON + timedelta(seconds=3000) + TICK, DAY + WEEK),
        (1, 4, 4.0, NOON + timedelta(seconds=4800) + 2 * TICK, DAY),
        (1, 5, 4.0, NOON, DAY + WEEK + timedelta(days=1)),
        (1, 6, 4.0, NOON, DAY - timedelta(days=1)),
        (LOWEST, 3, 0.0, NOON, DAY),
        (LOWEST, 3, 5.0, NOON - TICK, date(2024, 7, 30)),
        (LOWEST, 4, 2.5, NOON, DAY),
        (LOWEST, 4, 2.5, NOON, DAY),
        (HIGHEST, 4, 3.0, datetime(1969, 12, 31, 23, 55, tzinfo=UTC), date(1970, 1, 1)),
        (
            HIGHEST,
            2**32 + 5,
            1e6,
            datetime(1970, 1, 1, 0, 4, tzinfo=UTC),
            date(1970, 1, 1),
        ),
    ],
    "pref_lines": [
        (-line_number, folder, line)
        for line_number, (folder, line) in enumerate(
            [
                *(
                    ("2024-05-10", line)
                    for line in (
                        "",
                        ",",
                        "1",
                        "+1,-0,1.",
                        "001\t2,.5e1,x",
                        "1,3,1e999",
                        "1,4,1d",
                    )
                ),
                *(
                    ("2024-05-10", line)
                    for line in (
                        "1,5,0x10",
                        "1,6, 2",
                        "1,7\r",
                        "1,8,\x00",
                        "١,9",
                        "1,2,-3",
                    )
                ),
                ("2024-01-31", f"{LOWEST},{HIGHEST}"),
                ("2024-01-30", f"{LOWEST},2"),
                ("2024-07-28", f"{HIGHEST + 1},2"),
                *(
                    (folder, "1,11")
                    for folder in (
                        "",
                        "..",
                        "_logs",
                        "a/b",
                        "2024-05-10 ",
                        "2024-04-31",
                        "2024-5-9",
                    )
                ),
            ],
            start=1,
        )
    ],
    "baskets": [
        (-1, 1, None, NOON, DAY),
        (-2, None, [], None, date(2024, 7, 9)),
        (-3, 1, [None, "", " ", "2", "2", "02"], NOON + WEEK, DAY + WEEK),
        (-4, 1, ["2", str(LOWEST)], NOON + WEEK + TICK, DAY + 2 * WEEK),
        *[(-5, 1, ["2", "3"], NOON, DAY)] * 3,
        *((-10 - user, user, EDGE_CASE_ITEMS, NOON, DAY) for user in range(4)),
        *(
            (-20 - user, user, EDGE_CASE_ITEMS[:2], NOON + TICK, DAY)
            for user in range(4)
        ),
        *(
            (-30 - user, user, EDGE_CASE_ITEMS[:1], NOON + 2 * TICK, date(2024, 7, 30))
            for user in range(4)
        ),
    ],
    "basket_lines": [
        (-line_number, line)
        for line_number, line in enumerate(
            [
                "",
                "   ",
                "lonely",
                " p  q\tq ",
                "m m m n n n",
                *[" ".join(EDGE_CASE_ITEMS)] * 3,
            ],
            1,
        )
    ],
    "tag_lines": [
        (-line_number, line)
        for line_number, line in enumerate(
            ["", "| |,", *[" a b ,|c\t\tc|" + ",".join(EDGE_CASE_ITEMS)] * 3], 1
        )
    ],
    "matrix_rows": [
        (-1, 5, None),
        (-2, 5, []),
        (-3, 5, _cells(None, (None, 1.0), (1, None), (1, NAN), (2, 0.0), (3, INF))),
        (-4, 5, _cells((1, -2.0), (1, -1.0), (1, 0.0), (-7, 3.0), (5, 4.0))),
        (-5, 5, _cells((1, -2e-30), (-7, 6e-30), (5, 8e-30))),
    ],
    "matrix_updates": [
        (-1, None, _cells((1, 1.0)), DAY),
        (-2, -4, _cells((1, 0.0), (5, 0.25)), DAY),
        (-2, -4, _cells((1, 0.0), (5, 0.25)), DAY),
        (-3, -4, _cells((5, -0.25), None), date(2024, 7, 9)),
        (-4, -99, None, DAY),
    ],
    "exception_lists": [("odd", None), ("odd", ", ,x_1,never-sold")],
    "embeddings": [
        (-1, None, 0),
        (-2, [], 0),
        (-3, [0.0, NAN, None], 0),
        *((-4 - copy, [0.3, INF, -0.1], 0) for copy in range(13)),
        (-20, [0.0] * 70 + [1.0], 0),
    ],
    "lineitem": [
        (-1, 1, 1, 1, 2.0),
        (1, None, 1, 1, 2.0),
        (1, -5, 1, 1, NAN),
        (1, 2, 1, 1, None),
        (1, 3, 1, 1, 0.0),
    ],
    "orders": [(-2, None)],
    "part": [(-5, "nameless", "")],
}


def write_tables(source_dir: str, target_dir: Path, *, usual: bool, odd: bool) -> str:
    """Write every table, including the rows from ``source_dir`` if ``usual`` and the edge-case rows if ``odd``."""
    for name, records in EDGE_CASE_ROWS.items():
        source = pq.read_table(f"{source_dir}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(source.column_names, record)) for record in records],
            source.schema,
        )
        table = pa.concat_tables(
            [source if usual else source[:0], edge_cases if odd else edge_cases[:0]]
        )
        pq.write_table(table, target_dir / f"{name}.parquet")
    return str(target_dir)
