"""Test that streaming jobs reach the same state regardless of input order, batching or a mid-batch failure."""

import random

import pyarrow.parquet as pq
import pytest

from curvecast import RecommendSettings
from curvecast.plans.catalog import ANALYSES
from curvecast.plans.sql import build_statement
from curvecast.sinks.tables import KeyedTable
from curvecast.sources.tables import read_stream
from curvecast.streaming.bars import CurrentBars, NextForecasts, TargetRecommendations
from tests.compare import assert_same_rows, column_values, rows_of, run_duckdb_query
from tests.market import (
    LAST_DAY,
    make_arrow_table,
    make_bar,
    bars,
    make_table_df,
    make_edge_case_tables,
    random_walk,
)


@pytest.fixture(scope="module")
def tables():
    return {
        name: random.Random(5).sample(rows, len(rows))
        for name, rows in make_edge_case_tables().items()
    }


def write_stream_input(data_dir, table_name: str, rows: list[tuple]) -> None:
    folder = data_dir / f"{table_name}.parquet"
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )


@pytest.mark.parametrize(
    ("name", "streamed", "last_output"),
    [
        ("stream_price_files", ["price_lines"], "status"),
        ("stream_current_bars", ["price_bars"], "bars"),
        ("stream_return_profiles", ["price_bars"], "profiles"),
        ("stream_next_forecast", ["price_bars"], "forecasts"),
        ("stream_forecast_scoring", ["price_bars"], "scored"),
        ("stream_target_recommendations", ["price_bars"], "recommendations"),
        ("stream_request_answers", ["rec_requests"], "answers"),
        ("stream_request_counts", ["rec_requests"], "counts"),
        ("stream_index_upsert", ["index_writes"], "index"),
        ("stream_forecast_errors", ["index_writes", "price_bars"], "errors"),
    ],
)
def test_out_of_order_stream_matches_batch_result_after_restart(
    spark,
    tables,
    quirky_dir,
    tmp_path,
    stopping,
    monkeypatch,
    name,
    streamed,
    last_output,
):
    monkeypatch.setattr("curvecast.sinks.tables.KEYS_PER_BUCKET", 4)

    def run_stream():
        return ANALYSES[name](spark, str(tmp_path), out=f"{tmp_path}/out")

    for table_name, rows in tables.items():
        write_stream_input(
            tmp_path, table_name, rows[::2] if table_name in streamed else rows
        )
    run_stream()
    write_stream_input(tmp_path, streamed[0], tables[streamed[0]][1::2])
    with stopping(last_output):
        run_stream()
    for table_name in streamed[1:]:
        write_stream_input(tmp_path, table_name, tables[table_name][1::2])
    result = rows_of(run_stream())
    assert_same_rows(result, run_duckdb_query(quirky_dir, build_statement(name)))
    if name == "stream_price_files":
        row_counts = [
            spark.read.parquet(f"{tmp_path}/out/{table_name}").count()
            for table_name in ("prices", "quarantine")
        ]
        assert row_counts == [
            column_values(result, "n_good").sum(),
            column_values(result, "n_bad").sum(),
        ]


def test_bar_corrections_retract_and_restore_forecast(spark, tmp_path):
    job = NextForecasts(spark, str(tmp_path))
    history = bars({"A": random_walk(1, 120)})
    null_close_batch = [make_bar(10**6, "A", LAST_DAY, None)]
    corrected_close = 31.0
    for batch, expected_closes in [
        (history, [random_walk(1)[0]]),
        (null_close_batch, []),
        (history, []),
        ([make_bar(10**6 + 1, "A", LAST_DAY, corrected_close)], [corrected_close]),
    ]:
        job.apply(make_table_df(spark, "price_bars", batch))
        assert (
            column_values(rows_of(job.result()), "last_close").tolist()
            == expected_closes
        )


def test_fraction_of_state_scanned_decreases_as_state_grows(spark, tmp_path):
    keys_df = spark.range(100).selectExpr("'T' || id AS ticker")
    scan_fractions = []
    for num_rows in (20_000, 200_000):
        state_table = KeyedTable(
            spark, f"{tmp_path}/{num_rows}", ["ticker"], bucket_by="ticker"
        )
        state_table.upsert(
            spark.range(num_rows).selectExpr("'T' || id AS ticker", "id")
        )
        state_table.upsert(
            spark.range(50).selectExpr("'T' || id AS ticker", "-id AS id")
        )
        matched_df = state_table.read(only=keys_df)
        assert sorted(column_values(rows_of(matched_df), "id")) == [
            *range(-49, 1),
            *range(50, 100),
        ]
        scan_fractions.append(
            sum(pq.read_metadata(file).num_rows for file in matched_df.inputFiles())
            / num_rows
        )
    assert scan_fractions[1] < 0.11 and scan_fractions[1] < scan_fractions[0] / 4


def test_spare_peers_are_recomputed_when_exhausted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("curvecast.streaming.bars.SPARE_PEERS", 1)
    job = TargetRecommendations(
        spark, str(tmp_path), "T0", RecommendSettings(window=2, shortlist=2)
    )
    job.apply(
        make_table_df(
            spark,
            "price_bars",
            bars({f"T{i}": [10.0 + i, 10.0, 10.0] for i in range(9)}),
        )
    )
    price_updates = [
        ("T1", 16.5, ["T2", "T3"]),
        ("T2", 15.5, ["T3", "T4"]),
        ("T8", 10.0, ["T3", "T8"]),
    ]
    for bar_id, (ticker, close, expected) in enumerate(price_updates, 10**6):
        job.apply(
            make_table_df(
                spark, "price_bars", [make_bar(bar_id, ticker, LAST_DAY, close)]
            )
        )
        assert sorted(column_values(rows_of(job.result()), "ticker")) == expected


def test_single_ticker_batch_reads_only_ticker_and_target_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("curvecast.sinks.tables.KEYS_PER_BUCKET", 4)
    closes = {f"T{i}": [10.0 + i, 10.0, 10.0] for i in range(60)}
    job = TargetRecommendations(
        spark, str(tmp_path), "T0", RecommendSettings(window=2, shortlist=2)
    )
    job.apply(make_table_df(spark, "price_bars", bars(closes)))
    state_files = list(tmp_path.glob("windows/*/*/*.parquet"))
    unrelated_files = [
        file
        for file in state_files
        if not {"T0", "T50"} & set(pq.ParquetFile(file).read()["ticker"].to_pylist())
    ]
    assert len(unrelated_files) >= len(state_files) - 2 > 10
    for file in unrelated_files:
        file.write_text("Deliberately unreadable, so that opening it fails the test.")
    job.apply(
        make_table_df(spark, "price_bars", [make_bar(10**6, "T50", LAST_DAY, 10.5)])
    )
    assert sorted(column_values(rows_of(job.result()), "ticker")) == ["T1", "T50"]
    job.apply(
        make_table_df(spark, "price_bars", [make_bar(10**6 + 1, "T50", LAST_DAY, None)])
    )
    assert sorted(column_values(rows_of(job.result()), "ticker")) == ["T1", "T2"]


def test_long_running_query_processes_backlog_and_compacts_output(spark, tmp_path):
    (tmp_path / "price_bars.parquet").mkdir()
    stream_df = read_stream(
        spark, "price_bars", f"{tmp_path}/price_bars.parquet", files_per_batch=1
    )
    job = CurrentBars(spark, f"{tmp_path}/out")
    assert rows_of(job.catch_up(stream_df)) == []
    for bar_id in (3, 9, 9, 1, 4, 2, 8, 7, 6):
        write_stream_input(
            tmp_path, "price_bars", [make_bar(bar_id, "A", LAST_DAY, float(bar_id))]
        )
    (query,) = job.start(stream_df)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert column_values(rows_of(job.result()), "close_price").tolist() == [9.0]
    assert len(job.output.folders()) == 3
