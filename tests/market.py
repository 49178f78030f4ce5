"""Test data builders. All prices, symbols, requests and malformed lines are synthetic."""

import itertools
import math
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from curvecast.sources.tables import SCHEMAS

TARGET = "ZQXV"
LAST_DAY = date(2025, 3, 28)
HEADER = "Date,Open,High,Low,Close,Volume"

_TIMESTAMP_TYPE = pa.timestamp("us")
_PRICE_FIELDS = dict.fromkeys(
    ["open_price", "high_price", "low_price", "close_price"], pa.float64()
)
_DOC_FIELDS = {
    "date": pa.string(),
    "trueprice": pa.float64(),
    "predictprice": pa.float64(),
    "regressionmodel": pa.string(),
}
_COLUMNS = {
    "price_bars": {
        "bar_id": pa.int64(),
        "ticker": pa.string(),
        "trade_date": pa.date32(),
    }
    | _PRICE_FIELDS
    | {"volume": pa.int64(), "received_at": _TIMESTAMP_TYPE},
    "price_lines": {
        "file_name": pa.string(),
        "line_no": pa.int32(),
        "line_text": pa.string(),
    },
    "ticker_lines": {"line_id": pa.int64(), "line_text": pa.string()},
    "rec_requests": {
        "request_id": pa.int64(),
        "requested_at": _TIMESTAMP_TYPE,
        "visitor_id": pa.int64(),
        "q": pa.string(),
    },
    "watch_targets": {"watch_id": pa.int64(), "ticker": pa.string()}
    | {"window_len": pa.int32(), "shortlist_len": pa.int32()},
    "index_writes": {
        "write_id": pa.int64(),
        "index_name": pa.string(),
        "doc_type": pa.string(),
    }
    | {
        "doc_no": pa.int32(),
        "doc": pa.struct(_DOC_FIELDS),
        "written_at": _TIMESTAMP_TYPE,
    },
    "corporate_actions": {
        "action_id": pa.int64(),
        "ticker": pa.string(),
        "ex_date": pa.date32(),
        "kind": pa.string(),
    }
    | {"new_shares": pa.int32(), "old_shares": pa.int32(), "cash_amount": pa.float64()}
    | {"status": pa.string(), "announced_at": _TIMESTAMP_TYPE},
}


def make_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(_COLUMNS[name], row)) for row in rows], pa.schema(_COLUMNS[name])
    )


def make_table_df(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def make_tickers_df(spark: SparkSession, tickers) -> DataFrame:
    return spark.createDataFrame(pa.table({"ticker": list(tickers)}))


def random_curves(count: int, length: int = 20) -> dict[str, np.ndarray]:
    walks = np.random.default_rng(count).normal(0, 0.02, (count, length)).cumsum(axis=1)
    return {f"T{i * 7919 % 10007}": curve for i, curve in enumerate(walks)}


def make_curves_df(spark: SparkSession, curves: Mapping[str, np.ndarray]) -> DataFrame:
    columns = {
        "ticker": list(curves),
        "ratios": list(curves.values()),
        "mean_close": np.arange(len(curves)) / 2,
    }
    return spark.createDataFrame(pa.table(columns))


def weekdays(count: int, end_date: date = LAST_DAY) -> list[date]:
    """Return the last ``count`` weekdays on or before ``end_date``, newest first."""
    days = (end_date - timedelta(days_ago) for days_ago in itertools.count())
    return list(itertools.islice((day for day in days if day.weekday() < 5), count))


def random_walk(seed: object, length: int = 200, start: float = 30.0) -> list[float]:
    """Generate a geometric random walk of prices, rounded to the nearest cent."""
    rng = random.Random(str(seed))
    return [
        round(start * math.exp(x), 2)
        for x in itertools.accumulate(rng.gauss(0, 0.015) for _ in range(length))
    ]


def make_bar(
    bar_id: int, ticker: str, day: date, close, open_price="close", days_late: float = 0
) -> tuple:
    open_price = close if open_price == "close" else open_price
    prices = [price for price in (open_price, close) if price is not None] or [None]
    received_at = datetime.combine(day, time(21)) + timedelta(days_late)
    return (
        bar_id,
        ticker,
        day,
        open_price,
        max(prices),
        min(prices),
        close,
        100,
        received_at,
    )


def _make_open_price(ticker: str, rank: int, closes: Sequence[float]) -> float | None:
    close = closes[rank - 1]
    if close is None or len(set(closes)) == 1 or not math.isfinite(close):
        return close
    return round(close * random.Random(f"{ticker}{rank}").uniform(0.99, 1.01), 2)


def bars(closes_by_ticker: Mapping[str, Sequence[float]]) -> list[tuple]:
    """Build feed rows from newest-first closes. IDs are multiples of 1000 to leave room for corrections."""
    ids = itertools.count(1000, 1000)
    return [
        make_bar(
            next(ids),
            ticker,
            day,
            closes[rank - 1],
            _make_open_price(ticker, rank, closes),
        )
        for ticker, closes in closes_by_ticker.items()
        for rank, day in enumerate(weekdays(len(closes)), 1)
    ]


def make_price_lines(closes_by_ticker: Mapping[str, Sequence[float]]) -> list[tuple]:
    """Build price file lines from newest-first closes, with the same dates, opens and closes as :func:`bars`."""
    lines = []
    for ticker, closes in closes_by_ticker.items():
        days = enumerate(weekdays(len(closes)), 1)
        texts = [
            HEADER,
            *(
                f"{day},{_make_open_price(ticker, rank, closes)},0,0,{closes[rank - 1]},100"
                for rank, day in days
            ),
        ]
        lines += [
            (f"{ticker}.csv", line_no, text) for line_no, text in enumerate(texts)
        ]
    return lines


def make_corporate_actions(*actions: tuple) -> list[tuple]:
    """Build corporate action rows, in order, from ``(ticker, ex_date, terms[, status])`` tuples.

    ``terms`` is ``(new_shares, old_shares)`` for a split or the cash amount for a dividend.
    """
    rows = []
    for ticker, ex_date, terms, *status in actions:
        fields = (
            ("split", *terms, None)
            if isinstance(terms, tuple)
            else ("dividend", None, None, terms)
        )
        rows.append(
            (
                len(rows),
                ticker,
                ex_date,
                *fields,
                *(status or ["declared"]),
                datetime(2025, 1, 1),
            )
        )
    return rows


def _with(closes: list, rank: int, value) -> list:
    return [*closes[: rank - 1], value, *closes[rank:]]


def _edge_case_closes() -> dict[str, list]:
    edge_case_symbols = [
        "AB.C",
        "A/B",
        "_U",
        ".H",
        "A B",
        "A%20B",
        "A+B",
        "A:B",
        "..",
        "low",
        "É",
        "ｚ",
        "😀",
        "N.csv",
    ]
    edge_case_symbols += ["AA", "A%41", "株" * 90, "\ufeffBOM", ""]
    return (
        {
            TARGET: random_walk(TARGET, 290),
            "LONG": random_walk("LONG", 1200),
            "DEAR": random_walk(1, start=700),
            "PENNY": random_walk(2, start=0.3),
        }
        | {symbol: random_walk(symbol) for symbol in edge_case_symbols}
        | {
            f"LEN{length}": random_walk(length, length)
            for length in (1, 90, 91, 180, 181, 182)
        }
        | {f"FLAT{i}": [12.5 + i // 3] * 200 for i in range(9)}
        | {
            "TWIN": random_walk(TARGET, 290)[:200],
            "DOUBLE": [2 * close for close in random_walk(TARGET, 290)],
        }
        | {
            "ZEROS": [0.0] * 200,
            "SIGNED": [-0.0] * 200,
            "MINUS": [-close for close in random_walk(3)],
        }
        | {
            "BASE91": _with(random_walk(4), 91, 0.0),
            "BASE181": _with(random_walk(5), 181, 0.0),
            "DIP": _with(random_walk(6), 21, 0.0),
        }
        | {
            "NAN1": _with(random_walk(7), 1, math.nan),
            "NULL92": _with(random_walk(8), 92, None),
        }
        | {
            "INF182": _with(random_walk(9, 300), 182, math.inf),
            "SPLIT": [*random_walk(10, 40), *random_walk(11, 160, 120)],
        }
        | {
            "SPIKE": _with(random_walk(12), 5, 1e7),
            "CHEAPER": [*random_walk(13, 95), *random_walk(14, 105, 40000)],
        }
    )


def _edge_case_bars(closes: Mapping[str, list]) -> list[tuple]:
    days = weekdays(200)
    rows = bars(
        closes
        | {
            "HALT": random_walk(15, 230),
            "GONE": random_walk(16, 230),
            "UNLISTED": random_walk(17),
        }
    )
    missing_dates = {
        "HALT": {*days[10:14], *days[100:108]},
        "GONE": set(days[:30]),
        TARGET: {days[50]},
    }
    rows = [row for row in rows if row[2] not in missing_dates.get(row[1], ())]
    max_id = max(row[0] for row in rows)
    rows += [
        make_bar(max_id + i, TARGET, LAST_DAY, 30 + i // 3 / 100, days_late=i / 9999)
        for i in range(1, 400)
    ]
    rows += [
        make_bar(max_id + 500, "HALT", days[10] - timedelta(6), 31.0),
        make_bar(
            max_id + 501, "HALT", days[104] - timedelta(days[104].weekday() + 2), 31.0
        ),
        make_bar(max_id + 502, "AB.C", days[3], math.nan, 30.0, days_late=5),
        make_bar(max_id + 503, "NAN1", LAST_DAY, 30.0, days_late=2),
        make_bar(max_id + 504, "A/B", days[100], 29.0, days_late=145),
        make_bar(max_id + 505, "_U", days[190], 29.0, days_late=270),
        make_bar(max_id + 506, "low", days[30], None, days_late=3),
        make_bar(max_id + 507, "low", days[30], None, days_late=4),
        make_bar(max_id + 508, "low", days[30], 30.5, days_late=9),
        make_bar(max_id + 509, "É", days[20], 31.0, None, days_late=-0.00002),
        make_bar(1, "A B", days[15], 99.0, days_late=4),
        (
            max_id + 510,
            ".H",
            days[7],
            30.0,
            29.0,
            31.0,
            50.0,
            None,
            datetime(2025, 3, 20),
        ),
        (
            max_id + 511,
            ".H",
            days[8],
            30.0,
            math.nan,
            -math.inf,
            30.0,
            None,
            datetime(2025, 3, 29),
        ),
    ]
    return rows + rows[::37]


def _edge_case_lines(closes: Mapping[str, list]) -> list[tuple]:
    fields = [
        "1e999",
        "1.",
        ".5",
        "1d",
        "0x10",
        "\t5",
        " +5.0E+1 ",
        "５",
        "",
        "-",
        "1_0",
        "NaN",
        "1e",
        ".",
    ]
    dates = [
        "2023-02-30",
        " 2023-01-05 ",
        "2023-1-5",
        "0000-01-01",
        "2023-01-05T10",
        "05/30/2023",
        "",
    ]
    overrides = {
        f"FIELD{i}.csv": {7: f"2025-03-20,30,0,0,{field}"}
        for i, field in enumerate(fields)
    }
    overrides |= {
        "DATES.csv": {i + 1: f"{text},30,0,0,31" for i, text in enumerate(dates)}
    }
    overrides |= {
        "BLANK.csv": {0: "\ufeffdate,open", 100: "", 120: "  ", 195: "2024-06-01,1"},
        "OPEN.csv": {
            0: " DATE ,open",
            3: '2025-03-26,"30,5",0,0,31',
            4: "2025-03-25,N/A,0,0,31",
        },
        "TWICE.csv": {
            0: "2025-03-31,1,1,1,1",
            1: "2025-03-28,x,0,0,1",
            2: "2025-03-28,2,0,0,2",
        },
    }
    overrides["TWICE.csv"][9] = "2025-03-28,3,0,0,3" + ",note" * 3000
    base_closes = dict(closes) | {
        name.removesuffix(".csv"): random_walk(name)
        for name in [*overrides, "GAP.csv", "NOHEAD.csv"]
    }
    base_closes |= {
        "HALT": random_walk(15, 230),
        "GONE": _with(random_walk(16, 230), 40, 1.0),
    }
    missing_lines = {("GAP.csv", 150), ("NOHEAD.csv", 0), ("HALT.csv", 50)}
    lines = [
        (name, line_no, overrides.get(name, {}).get(line_no, text))
        for name, line_no, text in make_price_lines(base_closes)
    ]
    return [line for line in lines if line[:2] not in missing_lines] + [
        ("EMPTY.csv", 0, HEADER),
        ("FAR.csv", 500, "2020-01-02,1,1,1,1"),
        ("PAGE.csv", 0, "<html>"),
        ("PAGE.csv", 1, "</html>"),
        ("OLD.csv.bak", 1, "2020-01-02,1,1,1,1"),
        ("LOUD.CSV", 1, "2020-01-02,1,1,1,1"),
    ]


def _edge_case_requests(symbols: list[str]) -> list[tuple]:
    rng = random.Random(1)
    queries = [
        *symbols,
        None,
        "",
        "zqxv",
        " ZQXV ",
        "ＺＱＸＶ",
        "../ZQXV",
        "x" * 3000,
        *[TARGET] * 10,
    ]
    start = datetime(2025, 3, 9, 1, 45)
    rows = [
        (
            i,
            start
            + timedelta(
                days=rng.choice([-22, -20, 0, 11, 12]), minutes=rng.randrange(300)
            ),
        )
        + (rng.choice([None, 1, 1, *range(2, 12)]), rng.choice(queries))
        for i in range(500)
    ]
    events = [
        (0, TARGET),
        (1800, "TWIN"),
        (1800, "DOUBLE"),
        (3600.000001, "TWIN"),
        (3601, None),
        (3602, TARGET),
    ]
    rows += [
        (1000 + i, start + timedelta(seconds=offset), 77, query)
        for i, (offset, query) in enumerate(events)
    ]
    return rows + rows[::13]


def _edge_case_writes() -> list[tuple]:
    rng = random.Random(2)
    days = weekdays(89)
    runs = [
        ("forecasts", f"{TARGET}.csv", 361),
        ("forecasts", "AB.C.csv", 181),
        ("forecasts", "FLAT0.csv", 180),
    ]
    runs += [
        ("forecasts", "LEN90.csv", 89),
        ("trial/1", f"{TARGET}.csv", 100),
        ("forecasts", TARGET, 95),
    ]
    models = ["lrm", "tree", "Tree", "all", None, 'a "b"\n{"index":é']
    rows = []
    for index_name, doc_type, count in runs:
        for i in range(count):
            doc = {
                "date": rng.choice(
                    [*[str(days[i % 89])] * 8, None, "03/28/2025", "2025-3-28"]
                ),
                "trueprice": rng.choice([12.5, 12.500005, 12.50002, None, math.nan]),
                "predictprice": rng.choice(
                    [rng.uniform(10, 40), 1e-7, 31.0, None, math.nan, -math.inf]
                ),
                "regressionmodel": rng.choice(models),
            }
            written_at = datetime(2025, 3, 1) + timedelta(hours=rng.randrange(60))
            rows.append(
                (
                    7 * len(rows),
                    index_name,
                    doc_type,
                    i % 89 + 1,
                    rng.choice([*[doc] * 15, None]),
                    written_at,
                )
            )
    rows.append(
        (
            5,
            "forecasts",
            f"{TARGET}.csv",
            200,
            dict.fromkeys(_DOC_FIELDS),
            datetime(2025, 1, 1),
        )
    )
    return rows + rows[::11]


def _edge_case_corporate_actions(symbols: list[str]) -> list[tuple]:
    rng = random.Random(3)
    days = [
        LAST_DAY - timedelta(days_ago)
        for days_ago in (-1, 0, 1, 5, 6, 28, 29, 126, 127, 277, 900)
    ]
    terms = [
        (2, 1),
        (1, 3),
        (7, 5),
        (0, 1),
        (2, None),
        (-2, -1),
        0.1,
        0.25,
        12.5,
        0.0,
        -1.0,
        None,
        math.nan,
        math.inf,
    ]
    statuses = ["declared", "corrected", "withdrawn", "Withdrawn", None]
    random_actions = [
        tuple(map(rng.choice, (symbols, days, terms, statuses))) for _ in range(600)
    ]
    rows = make_corporate_actions(*random_actions, ("SPLIT", weekdays(40)[-1], (4, 1)))
    for kind in ("Split", "spinoff"):
        rows.append((len(rows), TARGET, days[5], kind, 2, 1, 0.1, None, rows[0][-1]))
    return rows + rows[::17]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build rows for all tables, covering ties, duplicates, unsafe symbols and invalid values."""
    closes = _edge_case_closes()
    lines = _edge_case_lines(closes)
    symbols = sorted({name.removesuffix(".csv") for name, _, _ in lines} - {"LEN182"})
    ticker_lines = [
        *symbols,
        f"{TARGET},Twice Listed, Inc.",
        "",
        ",Nameless",
        "NOWHERE",
        "low ",
        "  ",
        '"Q',
    ]
    watched_tickers = [TARGET, "FLAT4", "LEN90", "LONG", "😀", "NOWHERE", None]
    settings = [
        (None, None),
        (90, 12),
        (2, 1),
        (30, 50),
        (89, 3),
        (1100, 6),
        (1, 6),
        (90, 0),
        (-5, None),
    ]
    settings += [(2**31 - 1, 6), (20, 2**31 - 1), (90, 6)]
    return {
        "price_bars": _edge_case_bars(closes),
        "price_lines": lines,
        "ticker_lines": list(enumerate(ticker_lines)),
        "rec_requests": _edge_case_requests(symbols),
        "watch_targets": [
            (i, ticker, *params)
            for i, (ticker, params) in enumerate(
                itertools.product(watched_tickers, settings)
            )
        ],
        "index_writes": _edge_case_writes(),
        "corporate_actions": _edge_case_corporate_actions([*closes, "NOWHERE"]),
    }


def write_market(data_dir: Path, tables: Mapping[str, list[tuple]]) -> None:
    """Write each table to ``data_dir`` as Parquet, in random row order. Omitted tables are written empty."""
    for name in _COLUMNS:
        rows = tables.get(name, [])
        pq.write_table(
            make_arrow_table(name, random.Random(0).sample(rows, len(rows))),
            data_dir / f"{name}.parquet",
        )


def write_edge_case_market(data_dir: Path) -> None:
    write_market(data_dir, make_edge_case_tables())
