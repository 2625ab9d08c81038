"""Builders for small test deliveries. All companies and figures are synthetic."""

import math
import random
import uuid
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerloom import schemas
from ledgerloom.schemas import STATEMENTS

DEFAULT_RECEIVED_AT = datetime(2025, 2, 1, tzinfo=UTC)

_MARCH_START = datetime(2025, 3, 1, tzinfo=UTC)
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}
_FEEDS = (
    schemas.SECTOR_MAP,
    schemas.PRICE_QUOTES,
    schemas.PRICE_BATCHES,
    schemas.SHEET_ROWS,
    schemas.SQL_DUMPS,
)
_COLUMNS = {
    table.name: table.columns
    | ({"received_at": "timestamp"} if table in STATEMENTS else {})
    for table in (*schemas.EXPORTS, *_FEEDS)
}


def append_table_file(folder: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append one Parquet file to a table. Columns missing from a row are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in _COLUMNS[table_name].items()}
    )
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write_delivery(folder: Path, **tables: list[dict]) -> str:
    for table_name in _COLUMNS:
        append_table_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def companies(*symbols: str, **fields: str) -> list[dict]:
    return [
        {"row_id": n, "symbol": symbol, **fields} for n, symbol in enumerate(symbols)
    ]


def entry(entry_id: int, symbol: str | None, year: str | int | None, **amounts) -> dict:
    """Build one statement row."""
    fields = {"year": year, **amounts}
    string_fields = {
        name: None if value is None else str(value) for name, value in fields.items()
    }
    return {
        "id": entry_id,
        "company_id": symbol,
        "received_at": DEFAULT_RECEIVED_AT,
        **string_fields,
    }


def history(symbol: str, first_id: int = 0, **series: list) -> list[dict]:
    """Build yearly statement rows ending in 2024."""
    rows = list(zip(*series.values()))
    return [
        entry(first_id + n, symbol, 2025 - len(rows) + n, **dict(zip(series, values)))
        for n, values in enumerate(rows)
    ]


def quote(
    quote_id: int, close_price: float | None, ticker="A.NS", hours=0, delay=1, day=1
) -> dict:
    """Build a closing price quote for the given day of 2024.

    It is fetched `hours` after `DEFAULT_RECEIVED_AT` and received `delay` hours later.
    """
    fetched_at = DEFAULT_RECEIVED_AT + timedelta(hours=hours)
    return {
        "quote_id": quote_id,
        "ticker": ticker,
        "price_date": date(2023, 12, 31) + timedelta(days=day),
        "close_price": close_price,
        "fetched_at": fetched_at,
        "received_at": fetched_at + timedelta(hours=delay),
    }


# The value pools are small and contain many round numbers, so that ties, rounding midpoints and
# threshold boundary values are common.
_AMOUNTS = (
    *(
        "0",
        "0",
        "0.1",
        "0.3",
        "0.7",
        "1",
        "1",
        "1.5",
        "2",
        "3",
        "5",
        "8",
        "10",
        "10",
        "20",
        "35",
    ),
    *("40", "60", "80", "100", "105", "999.5", "1500", "99999.99", "125000"),
    *("-0.3", "-10", "-2500", "1.005", "-2.675", " 7.\n", "+.5", "2.5e1", "1E-3"),
    *("1e16", "1,200", "12%", "inf", "-", "nan", "", None, None),
)
_PERIOD_FORMATS = (
    *["Mar {}"] * 8,
    *(
        "{}",
        "{}.5",
        "Sep {}",
        "DEC  {}",
        "\tapr {}\n",
        "Mar {} 9m",
        "Xyz {}",
        "Dec {} a\nb)",
    ),
)
_EDGE_CASE_PERIODS = (
    "TTM",
    " ttm",
    "Mar-24",
    "FY23",
    "March 2020",
    " ",
    "nan",
    None,
    "a" * 25,
)
_VENDOR_PERIODS = (
    "3 Years:",
    "3year",
    "5 Years: ",
    "10 Years:",
    "ttm",
    "1 Year:",
    "Last",
)
_TEXTS = ("Solid.", " padded \n", 'it\'s "so"\\', " ", "nan", "", None, "₹ 𝄞")


def _generate_edge_case_statement(
    rng: random.Random, statement: schemas.Export, symbols: list
) -> list[dict]:
    rows = []
    for symbol in symbols:
        # All TWIN* symbols share a seed, so they get the same rows and the same feature vector.
        symbol_rng = random.Random(f"{statement.name} {str(symbol).rstrip('abcdefgh')}")
        last_year = symbol_rng.choice([2024, 2024, 2024, 2022, 2016])
        years = range(
            last_year - symbol_rng.choice([0, 1, 2, 4, 7, 12, 14, 14]) + 1,
            last_year + 1,
        )
        periods = [
            symbol_rng.choice(_PERIOD_FORMATS).format(year)
            for year in (*years, *years[-2:])
        ]
        pools = {
            name: symbol_rng.sample(_AMOUNTS, symbol_rng.choice([1, 3, 12]))
            for name in statement.numbers
        }
        for period in periods + symbol_rng.sample(_EDGE_CASE_PERIODS, 2):
            amounts = {name: symbol_rng.choice(pool) for name, pool in pools.items()}
            received_at = _MARCH_START + timedelta(hours=rng.choice([-99, -1, 0, 3]))
            rows.append(
                entry(len(rows) - 5, symbol, period, **amounts)
                | {"received_at": received_at}
            )
    return rows


def _generate_edge_case_exports(
    rng: random.Random, listed_symbols: list[str]
) -> dict[str, list[dict]]:
    symbols = [*listed_symbols, "c1", "C2 ", "UNLISTED" * 3, "null", None]

    def random_vendor_metric() -> str | None:
        period = rng.choice(_VENDOR_PERIODS)
        value = rng.choice(
            ["15%", "20 %", "-5%", "10%", "22.25%", "9.995%", "1-2%", "%", "48%"]
        )
        return rng.choice([f"{period} {value}"] * 8 + [None, "NULL"])

    def generate_rows(num_rows: int, **generators) -> list[dict]:
        return [
            {"id": n, "company_id": rng.choice(symbols)}
            | {c: generate() for c, generate in generators.items()}
            for n in range(num_rows)
        ]

    def random_text() -> str | None:
        return rng.choice(_TEXTS)

    company_names = (
        " Zed Bank Ltd\n",
        "LTD of BANKS",
        "bank ltd",
        "Mills Ltd",
        "nan",
        None,
    )
    company_rows = [
        {"row_id": n, "symbol": symbol, "company_name": rng.choice(company_names)}
        | {"website": random_text(), "about_company": random_text()}
        | {
            c: rng.choice(_AMOUNTS)
            for c in schemas.COMPANIES.numbers
            if "TWIN" not in str(symbol)
        }
        for n, symbol in enumerate([*listed_symbols, *listed_symbols[:5], "NULL", None])
    ]
    analysis_rows = generate_rows(
        150, **dict.fromkeys(schemas.VENDOR_TEXT_COLUMNS, random_vendor_metric)
    )
    return {
        "companies": company_rows,
        **{s.name: _generate_edge_case_statement(rng, s, symbols) for s in STATEMENTS},
        "analysis": [
            row for row in analysis_rows if "TWIN" not in str(row["company_id"])
        ],
        "prosandcons": generate_rows(300, pros=random_text, cons=random_text),
        "annual_reports": generate_rows(
            60,
            year=lambda: rng.choice(_EDGE_CASE_PERIODS),
            annual_report_url=random_text,
        ),
    }


def _generate_edge_case_prices(
    rng: random.Random, listed_symbols: list[str]
) -> dict[str, list[dict]]:
    tickers = [
        *(f"{symbol}.NS" for symbol in listed_symbols[:12]),
        ".NS",
        "C1.ns",
        "C1.NS ",
        "X.NS.NS",
    ]
    close_prices = (1.00005, 0.03125, 2.5, 40.0, 640.0, 0.0, -3.0)
    close_prices += (99999999.99995, math.nan, math.inf, None)
    days = (60, 366, -991, -990, -1000, -1800, -3700)
    quotes = [
        quote(
            n,
            rng.choice(close_prices),
            rng.choice(tickers),
            hours=rng.choice([0, 0, 23, 24, 100, 870]),
            delay=rng.choice([0, 24, 25]),
            day=rng.choice(days),
        )
        for n in range(300)
    ]
    batches = [
        quote(n, None, hours=rng.choice([0, 5]), day=rng.choice([60, 400]))
        | {
            "batch_id": n,
            "tickers": rng.choices([*tickers, None], k=rng.choice([0, 6, 6])),
        }
        | {
            "closes": rng.choice(
                [None, *(rng.choices(close_prices, k=k) for k in (3, 6, 6, 9))]
            )
        }
        for n in range(30)
    ]
    return {"price_quotes": quotes, "price_batches": batches}


def _to_sheet_rows(exports: dict[str, list[dict]]) -> list[dict]:
    """Split each export into two workbooks with far-apart ids, ragged rows and a repeated header."""
    rows = []
    for index, export in enumerate(schemas.EXPORTS):
        columns = export.source_columns
        records = [
            list(map((row | {"id": "?"}).get, columns)) for row in exports[export.name]
        ]
        header = [*map(str.title, columns), None]
        for workbook_id, subset in (
            (-index, records[::2]),
            (2**62 + index, records[1::2]),
        ):
            malformed_rows = [
                header,
                None,
                [],
                ["", "NULL"],
                subset[0][:3],
                [*subset[1], "extra"],
            ]
            rows += [
                {
                    "workbook_id": workbook_id,
                    "sheet": export.name,
                    "row_no": n,
                    "cells": cells,
                }
                for n, cells in enumerate(
                    [["Banner"], header, *malformed_rows, *subset]
                )
            ]
    return [
        *rows,
        {"workbook_id": 99, "sheet": "Companies", "row_no": 2, "cells": ["X"]},
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate a delivery of mostly edge-case rows, in random order and with some duplicates."""
    rng = random.Random(seed)
    listed_symbols = [
        *(f"C{seed * n}" for n in range(45)),
        *(f"TWIN{c}" for c in "abcdefgh"),
    ]
    listed_symbols += ["Ｚ", "𝄞&", "C1"]
    exports = _generate_edge_case_exports(rng, listed_symbols)
    tables = exports | _generate_edge_case_prices(rng, listed_symbols)
    tables = {
        name: rows + rows[::7] * (name != "companies") for name, rows in tables.items()
    }
    tables["sheet_rows"] = _to_sheet_rows(exports)
    tables["sector_map"] = [
        {
            "symbol": symbol,
            "sector": rng.choice(["Banking", "Banking", "BANKING", "IT", "Mills"]),
        }
        for symbol in [*listed_symbols[4:], "c1", "GONE"]
    ]
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
