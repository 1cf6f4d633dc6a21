"""A small synthetic dataset of the edge cases that the schemas allow.

Covers cases missing from the sample data: negative and zero measures, ties, orphaned rows, a skewed pair with half
of all rows, a row duplicated hundreds of times, gaps in page numbers, and malformed pages and archive lines.
"""

from __future__ import annotations

import json
import random
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from poolscope import schemas
from tests.support import (
    INPUT_TABLES,
    START_EPOCH_SECONDS,
    make_arrow_table,
    at,
    body,
    make_pair,
    poll,
    make_api_record,
)

MALFORMED_BODIES = [
    "",
    "<html>\n</html>",
    '{"pairs": null, "total": 3}',
    '{"pairs": [{"address": "po',
    "[]",
    "{} {}",
]
NUMERIC_STRINGS = [
    "4",
    "0",
    "-2.5",
    " 8 ",
    "+1e1",
    "4",
    "16",
    "0.25",
    "n/a",
    "",
    "NaN",
    "1,204.5",
    None,
]
PAIR_NAMES = ["A-B", "A-B", "A-B-C", "AB", "-B", "A-", " a -é", None]


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    rows_by_table = {
        "tokens": [
            (n, f"mint{n}", rng.choice(["A", "a", "Ａ", " B", "b!", "", None]))
            for n in range(1, 13)
        ],
        "pairs": _pairs(rng),
        "pair_history": _generate_history(rng),
        "listing_records": _generate_listing_records(rng),
        "listing_pages": _generate_listing_pages(rng),
        "archive_lines": _generate_archive_lines(rng),
        "source_responses": _generate_responses(rng),
    }
    return _write(folder, rows_by_table)


def write_empty_tables(folder: Path) -> str:
    return _write(folder, {})


def _write(folder: Path, rows_by_table: dict[str, list]) -> str:
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table.ddl, rows_by_table.get(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def _with_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _pairs(rng: random.Random) -> list[dict]:
    token_pairs = [(rng.randint(1, 5), rng.randint(1, 5)) for _ in range(20)]
    token_pairs += [(5, 6), (7, 6), (7, 8), (10, 11), (9, 9), (1, 99)]
    return [
        make_pair(
            n,
            x,
            y,
            bin_step=rng.choice([1, 25]),
            hide=n % 11 == 0,
            is_blacklisted=n % 7 == 0,
        )
        for n, (x, y) in enumerate(token_pairs, start=1)
    ]


def _generate_history(rng: random.Random) -> list[tuple]:
    """Generate three bursts of polls: around midnight, around the start of the last day, and at its end."""
    offsets = [
        start + 30 * step for start in (-3600, 82_800, 165_600) for step in range(240)
    ]
    rows = []
    for pair_id in [*range(1, 19), *range(21, 27), 77]:
        sample_rate = {1: 1.0, 2: 0.5, 3: 0.003}.get(pair_id, 0.06)
        trades, fees = rng.choice([0.0, 2.0**27]), 0.0
        for offset in [offset for offset in offsets if rng.random() < sample_rate]:
            for tie_index in range(4 if pair_id == 1 else 1):
                trades += rng.choice([0, 1, 2, 3, 64, 2, 5, -8])
                fees += rng.choice([0, 0, 0.25, 1, -0.25])
                reported_fees = None if pair_id == 4 or rng.random() < 0.3 else fees
                liquidity = {5: 0.0, 6: 64.0, 7: -4.0}.get(
                    pair_id, rng.choice([1, 1, 1, 0]) * rng.uniform(1, 99)
                )
                price = (
                    2.0
                    if pair_id == 6
                    else rng.choice([0.5, 1.0, 2.0, 3.0, 4.0, 8.0, 0.0, -1.0])
                )
                rows.append(
                    poll(
                        offset,
                        pair_id,
                        price,
                        liquidity,
                        trades,
                        reported_fees,
                        1_000_000 - offset + tie_index,
                    )
                )
    return _with_duplicates(rng, rows) + [rows[2000]] * 700


def _generate_record(rng: random.Random) -> dict:
    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.05 else value

    return make_api_record(
        maybe_null(f"pool{rng.choice([1, 1, 2, 3, 4, 5, 26, 40, 41, 42, 43, 44])}"),
        rng.choice([9.0, 5.0, 5.0, 1.0, 1.0, 0.0, -1.0, None]),
        name=rng.choice(PAIR_NAMES),
        mint_x=maybe_null(f"mint{rng.randint(9, 18)}"),
        mint_y=maybe_null(f"mint{rng.randint(9, 18)}"),
        base_fee_percentage=maybe_null(rng.choice(["0.25", "0.250", "2.5e-1", "1"])),
        liquidity=rng.choice(NUMERIC_STRINGS),
        cumulative_trade_volume=rng.choice(NUMERIC_STRINGS[:9]),
        cumulative_fee_volume=rng.choice(NUMERIC_STRINGS),
        hide=maybe_null(rng.random() < 0.1),
        launchpad=rng.choice([None, "Pad", " pad ", ""]),
        tags=rng.choice([None, [], [None, ""], ["Meme", " meme", "new"]]),
        fees=maybe_null(
            dict.fromkeys(schemas.STATISTICS_WINDOWS, rng.choice([0.0, 2.0, None]))
        ),
    )


def _generate_polls() -> list[tuple[int, int]]:
    """Return snapshot IDs and offsets in seconds: one poll already stored, late polls, two tied polls, and new polls."""
    return [
        (1_000_000 - 165_600, 165_590),
        (5, -3000),
        (6, 86_390),
        (7, 172_900),
        (8, 172_900),
        (3, 173_000),
    ]


def _generate_listing_records(rng: random.Random) -> list[dict]:
    amounts = [Decimal(2**64 - 1), Decimal(0), None]
    rows = [
        {
            "snapshot_id": snapshot_id,
            "page": page,
            "pos": pos,
            "fetched_at": START_EPOCH_SECONDS + offset - page,
        }
        | _generate_record(rng)
        | {"reserve_x_amount": amounts[pos % 2], "reserve_y_amount": amounts[pos % 3]}
        for snapshot_id, offset in _generate_polls()
        for page in range(3)
        for pos in range(8)
    ]
    return _with_duplicates(rng, rows)


def _generate_page(rng: random.Random) -> str:
    if rng.random() < 0.2:
        return rng.choice(MALFORMED_BODIES)
    schema_violations = [{}] * 12 + [
        {"bin_step": 2.5},
        {"address": 7},
        {"hide": "no"},
        {"volume": []},
        {"note": {"a": 1}},
    ]
    elements = [
        _generate_record(rng) | rng.choice(schema_violations)
        for _ in range(rng.choice([0, 3, 4, 5, 6, 7, 8]))
    ]
    if elements and rng.random() < 0.3:
        elements.insert(
            rng.randint(0, len(elements)), rng.choice([None, 3, "text", [], {}])
        )
    page = {"pairs": elements, "total": rng.choice([40, 41, "42", 2.5, None])}
    return json.dumps(page, indent=rng.choice([None, None, None, 0]))


def _generate_listing_pages(rng: random.Random) -> list[tuple]:
    pages = [
        (
            snapshot_id,
            page,
            START_EPOCH_SECONDS + offset - page % 7,
            _generate_page(rng),
        )
        for snapshot_id, offset in _generate_polls()
        for page in (0, 1, 3, 29, 30, 59, 95)
    ]
    return _with_duplicates(rng, [*pages, (9, 2, START_EPOCH_SECONDS, "")])


def _generate_archive_lines(rng: random.Random) -> list[tuple]:
    timestamps = [
        f"{at(offset):%Y_%m_%dT%H_%M}:00" for offset in (0, 0, 60, 60, 120, 86_400)
    ]
    timestamps += ["2024_02_30T00_00:00", "2024_01_01T00_00:30"]
    return [
        (
            file_name,
            line_number,
            f'{{"timestamp": "{rng.choice(timestamps)}", "data": {_generate_page(rng)}}}'.partition(
                "\n"
            )[
                0
            ],
        )
        for file_name in (
            "b/archive_2024_01_01.jsonl.gz",
            "a/archive_2024_01_01.jsonl.gz",
            "archive_2024_13_01.jsonl.gz",
        )
        for line_number in range(1, 16)
    ]


def _generate_responses(rng: random.Random) -> list[tuple]:
    """Generate one poll per termination condition. Pages without an override return one active record."""
    inactive_body = body(make_api_record(daily_volume=0.0))
    always_fails = object()
    overrides_by_snapshot = {
        1: {59: inactive_body, 70: always_fails},
        2: {
            5: inactive_body,
            29: body(make_api_record(daily_volume=-1.0)),
            59: body(make_api_record(daily_volume=0.0), None),
        },
        3: {33: body()},
        4: {41: always_fails},
        5: {2: "<html>"},
        6: dict.fromkeys(range(30, 60)),
        7: dict.fromkeys(range(30)),
        8: {12: None},
    }
    rows = []
    for snapshot_id, page_overrides in overrides_by_snapshot.items():
        for page in range(90):
            response = page_overrides.get(page, body(make_api_record()))
            success_attempt = (
                11 if response is always_fails else rng.choice([1, 1, 1, 1, 2, 3, 10])
            )
            for attempt in range(1, success_attempt + 2 if response else 0):
                status = rng.choice(
                    [200, 204] if attempt >= success_attempt else [429, 500, 302, None]
                )
                text = (
                    response
                    if attempt == success_attempt and response is not always_fails
                    else body(make_api_record("other"))
                )
                fetched_at = START_EPOCH_SECONDS + 9 * page + attempt
                rows.append(
                    (
                        snapshot_id,
                        page,
                        attempt,
                        fetched_at,
                        rng.randint(1, 900),
                        status,
                        text,
                    )
                )
    return _with_duplicates(rng, rows)
