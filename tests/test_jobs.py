"""Tests for batch job outputs, including idempotent reruns and recovery from interruption."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from curvecast import ForecastSettings, RecommendSettings
from curvecast.jobs import forecast, index, prices, recommend
from curvecast.jobs.lookup import LookupStore
from curvecast.jobs.models import LinearModelStore, diff_linear_models
from curvecast.operators.curves import build_feed_curves
from curvecast.operators.documents import to_documents
from curvecast.operators.examples import build_feed_examples
from curvecast.operators.linear import linear_forecast
from curvecast.operators.price_files import validate_lines, deduplicate_file_bars
from curvecast.operators.recommend import recommend_many
from curvecast.sinks.tables import Table
from curvecast.sources.tables import table
from tests.compare import assert_same_rows, column_values, grouped, rows_of
from tests.market import (
    HEADER,
    make_bar,
    bars,
    make_price_lines,
    make_table_df,
    make_tickers_df,
    make_corporate_actions,
    random_walk,
    weekdays,
)

SHORT = RecommendSettings(window=3, shortlist=2)
CLOSES = {
    "A": [13, 12, 11, 10],
    "B": [14, 12, 11, 10],
    "C": [130, 120, 110, 100],
    "D": [7, 8, 9, 10],
}


def read_table_rows(spark, output_dir, table_name: str) -> list[dict]:
    return rows_of(Table(spark, f"{output_dir}/{table_name}").read())


def read_skip_reasons(spark, output_dir) -> dict[str, str]:
    return {
        row["ticker"]: row["reason"]
        for row in read_table_rows(spark, output_dir, "skipped")
    }


def test_publish_recovers_from_interruption_and_upserts_by_doc_no(
    spark, tmp_path, stopping
):
    def publish(closes, score_len):
        lines_df = make_table_df(spark, "price_lines", make_price_lines(closes))
        return forecast.publish_forecasts(
            make_tickers_df(spark, "AB"),
            lines_df,
            str(tmp_path),
            ForecastSettings(20, score_len),
        )

    def read_index():
        return grouped(
            rows_of(index.open_index(spark, f"{tmp_path}/index").read()),
            "doc_type",
            "doc_no",
        )

    initial_closes = {"A": random_walk(1, 230), "B": random_walk(2, 230)}
    with stopping("batches"):
        publish(initial_closes, 200)
    batches = rows_of(publish(initial_closes, 200).batches)
    assert sorted(row["payload"].count("\n") // 2 for row in batches) == [
        20,
        20,
        180,
        180,
    ]
    before = read_index()
    assert [column_values(rows, "doc_no").tolist() for rows in before.values()] == [
        list(range(1, 201))
    ] * 2

    publish({"A": random_walk(3, 230)}, 10)
    after = read_index()
    assert after["B.csv"] == before["B.csv"] and read_skip_reasons(spark, tmp_path) == {
        "B": "no_data"
    }
    assert [new == old for new, old in zip(after["A.csv"], before["A.csv"])] == [
        False
    ] * 10 + [True] * 190


def test_legacy_forecast_reports_skip_reasons(spark, tmp_path):
    closes = {
        "OK": random_walk(1),
        "DEAR": random_walk(2, start=700),
        "SHORT": random_walk(3, 180),
        "BAD": [1, 1, None, *random_walk(4)],
    }
    volatile_open_lines = [
        ("WILD.csv", r, f"2025-01-01,{r % 2 * 10_000},0,0,5") for r in range(1, 182)
    ]
    lines_df = make_table_df(
        spark, "price_lines", make_price_lines(closes) + volatile_open_lines
    )
    result = forecast.publish_forecasts(
        make_tickers_df(spark, [*closes, "WILD"]),
        lines_df,
        str(tmp_path),
        ForecastSettings.as_written(),
    )
    assert set(column_values(rows_of(result.documents), "doc_type")) == {"OK.csv"}
    assert sorted(
        tuple(row.values()) for row in read_table_rows(spark, tmp_path, "skipped")
    ) == [
        ("BAD", "bad_price", 3),
        ("DEAR", "diverged", None),
        ("SHORT", "short_history", None),
        ("WILD", "no_model", None),
    ]


@pytest.mark.parametrize(
    ("target", "status", "files"),
    [
        ("A", "ok", {"A.rec": "B\nC\n"}),
        ("Z", "zero_base", {}),
        ("../A", "unlisted", {}),
    ],
)
def test_recommend_for_target_writes_file_or_skip_reason(
    spark, tmp_path, target, status, files
):
    lines_df = make_table_df(
        spark, "price_lines", make_price_lines(CLOSES | {"Z": [1, 1, 1, 0]})
    )
    result = recommend.recommend_for_target(
        make_tickers_df(spark, "ABCDZ"), lines_df, target, str(tmp_path), SHORT
    )
    assert (
        result.status == read_skip_reasons(spark, tmp_path).get(target, "ok") == status
    )
    assert {
        file.name: file.read_text() for file in Path(result.folder).iterdir()
    } == files
    assert len(read_table_rows(spark, tmp_path, "report")) == (3 if files else 0)


def test_rerun_preserves_responses_to_processed_requests(spark, tmp_path):
    def process_requests(queries, tickers):
        requests_df = make_table_df(
            spark,
            "rec_requests",
            [(i, datetime(2025, 1, 1), 1, q) for i, q in enumerate(queries)] * 2,
        )
        lines_df = make_table_df(spark, "price_lines", make_price_lines(CLOSES))
        responses_df = recommend.answer_requests(
            requests_df, make_tickers_df(spark, tickers), lines_df, str(tmp_path), SHORT
        )
        return sorted(
            (row["request_id"], row["status"], row["peers"])
            for row in rows_of(responses_df)
        )

    initial_responses = process_requests(["A", None, "a", "E"], "ABCDE")
    assert initial_responses == [
        (0, "ok", ["B", "C"]),
        (1, "missing_target", []),
        (2, "unknown_target", []),
        (3, "no_service", []),
    ]
    assert process_requests(["A", None, "a", "E", "A"], "AD") == [
        *initial_responses,
        (4, "ok", ["D"]),
    ]


def test_lookup_table_is_replaced_atomically(spark, tmp_path, stopping):
    def build_lookup(tickers):
        recommend.build_lookup_table(
            make_tickers_df(spark, tickers),
            make_table_df(spark, "price_bars", bars(CLOSES)),
            output_dir,
            SHORT,
        )

    output_dir = str(tmp_path)
    build_lookup("ABCD")
    with stopping("lookup"):
        build_lookup("ABE")
    assert set(
        column_values(read_table_rows(spark, output_dir, "lookup"), "target")
    ) == set("ABCD")
    build_lookup("ABE")
    assert sorted(
        column_values(read_table_rows(spark, output_dir, "lookup"), "target")
    ) == ["A", "B"]
    assert read_skip_reasons(spark, output_dir) == {"E": "no_data"}


def test_export_replaces_all_previous_files(spark, tmp_path):
    curves_df = build_feed_curves(
        make_table_df(spark, "price_bars", bars(CLOSES)), SHORT
    )
    recommend.write_recommendation_files(curves_df, str(tmp_path), SHORT)
    export_dir = recommend.write_recommendation_files(
        curves_df, str(tmp_path), SHORT, make_tickers_df(spark, ["A", "../B", "b"])
    )
    assert {file.name: file.read_text() for file in Path(export_dir).iterdir()} == {
        "A.rec": "B\nC\n"
    }


def test_exported_files_have_expected_format(spark, tmp_path):
    feed_df = make_table_df(
        spark,
        "price_bars",
        [make_bar(r, "AB.C", day, 4.0 - r) for r, day in enumerate(weekdays(4))],
    )
    price_file = Path(
        prices.write_price_files(feed_df, f"{tmp_path}/prices"), "AB.C.csv"
    )
    assert price_file.read_text().splitlines()[:2] == [
        HEADER,
        "2025-03-28,4.0,4.0,4.0,4.0,100",
    ]
    predictions_df = linear_forecast(
        build_feed_examples(feed_df, ForecastSettings(1, 2))
    )
    forecast_file = Path(
        forecast.write_forecast_files(predictions_df, f"{tmp_path}/forecasts"),
        "AB.C.csv",
    )
    assert (
        forecast_file.read_text()
        == "Date,Trueprice,Predictprice\n2025-03-27,3.0,4.0\n2025-03-28,4.0,6.0\n"
    )


def test_ingest_loads_or_quarantines_lines_idempotently(spark, tmp_path):
    # Synthetic input with deliberately malformed lines.
    lines = [
        HEADER,
        "2024-01-03,N/A,0,0,1",
        "2024-01-03,1,0,0,2",
        "",
        "2024-01-03,3,0,0,4",
        "2024-02-30,1,1,1,1",
    ]
    (tmp_path / "in").mkdir()
    for file_name in ("A.csv", "A.csv.bak", "A.csv.gz"):
        (tmp_path / "in" / file_name).write_text("\r\n".join(lines))
    for _ in range(2):
        prices.ingest_folder(spark, f"{tmp_path}/in", str(tmp_path))
        assert [
            (row["ticker"], row["close_price"])
            for row in read_table_rows(spark, tmp_path, "prices")
        ] == [("A", 2.0)]
        assert sorted(
            tuple(row.values())
            for row in read_table_rows(spark, tmp_path, "quarantine")
        ) == [
            ("A.csv", line_no, lines[line_no], reason)
            for line_no, reason in (
                (1, "bad_price"),
                (4, "repeated_date"),
                (5, "bad_date"),
            )
        ]


def test_incremental_feed_merge_is_order_independent(
    spark, run, quirky_dir, tmp_path, stopping
):
    def merge_batch(predicate):
        price_table = prices.PriceTable(spark, f"{tmp_path}/prices")
        price_table.start_from(
            deduplicate_file_bars(
                validate_lines(table(spark, quirky_dir, "price_lines"))
            )
        )
        price_table.merge(table(spark, quirky_dir, "price_bars").filter(predicate))
        return price_table

    merge_batch("bar_id % 2 = 1")
    with stopping("prices"):
        merge_batch("bar_id % 2 = 0")
    merge_batch("bar_id % 2 = 0")
    assert_same_rows(
        rows_of(merge_batch("bar_id % 1000 = 0").read()),
        run("merge_price_feed", quirky_dir),
    )


def test_document_upsert_is_idempotent(spark, run, quirky_dir, tmp_path, stopping):
    predictions_df = linear_forecast(
        build_feed_examples(table(spark, quirky_dir, "price_bars"))
    )
    documents_df = to_documents(
        predictions_df.withColumn("regressionmodel", F.lit("lrm"))
    ).checkpoint()

    def publish():
        restored_index = index.restore_index(
            table(spark, quirky_dir, "index_writes"), f"{tmp_path}/index"
        )
        return index.upsert_documents(restored_index, documents_df).select(
            "index_name", "doc_type", "doc_no", "doc.*", "action"
        )

    expected = run("upsert_forecast_index", quirky_dir)
    with stopping("index"):
        publish()
    assert_same_rows(rows_of(publish()), expected)
    expected_on_rerun = [
        row | {"action": row["action"].replace("inserted", "replaced")}
        for row in expected
    ]
    assert_same_rows(rows_of(publish()), expected_on_rerun)


def test_model_refresh_rewrites_only_changed_tickers_and_is_idempotent(
    spark, tmp_path, stopping
):
    settings = ForecastSettings(5, 5)
    days = weekdays(20)
    rows = bars(
        {
            ticker: random_walk(ticker, 20)
            for ticker in ("SAME", "RESENT", "FIXED", "SPOILED")
        }
        | {"GROWN": random_walk(1, 10)}
    )
    resent_bar = next(row for row in rows if row[1] == "RESENT")
    rows += [
        (10**6, *resent_bar[1:-1], datetime(2025, 4, 2)),
        make_bar(10**6 + 1, "FIXED", days[7], 31.0, days_late=15),
        make_bar(10**6 + 2, "SPOILED", days[0], None, days_late=5),
        make_bar(10**6 + 3, "GROWN", days[10], 31.0, days_late=20),
    ]
    feed_df = make_table_df(spark, "price_bars", rows)
    open_store = lambda: LinearModelStore(spark, f"{tmp_path}/store", settings)
    old_models_df = open_store().refresh(feed_df.filter("received_at < '2025-03-29'"))
    with stopping("lines"):
        open_store().refresh(feed_df)
    new_models_df = open_store().refresh(feed_df)
    assert {
        row["ticker"]: row["action"]
        for row in rows_of(diff_linear_models(old_models_df, new_models_df))
    } == {
        "SAME": "unchanged",
        "RESENT": "unchanged",
        "FIXED": "refit",
        "SPOILED": "removed",
        "GROWN": "added",
    }
    last_write_df = spark.read.parquet(
        Table(spark, f"{tmp_path}/store/lines").folders()[-1]
    )
    assert sorted(column_values(rows_of(last_write_df), "ticker")) == [
        "FIXED",
        "GROWN",
        "SPOILED",
    ]
    assert_same_rows(
        rows_of(new_models_df),
        rows_of(LinearModelStore(spark, f"{tmp_path}/full", settings).refresh(feed_df)),
    )

    files_before = set(tmp_path.rglob("*"))
    open_store().refresh(feed_df)
    assert set(tmp_path.rglob("*")) == files_before
    with pytest.raises(ValueError, match="other settings"):
        LinearModelStore(
            spark, f"{tmp_path}/store", ForecastSettings(5, 5, feature="open")
        )


@pytest.mark.parametrize(
    "days_late", [9, -30], ids=["at the time of the last row", "long before it"]
)
def test_late_arriving_row_is_applied_regardless_of_received_at(
    spark, tmp_path, days_late
):
    settings = ForecastSettings(5, 5)
    rows = bars({"A": random_walk(1, 20)})
    store = LinearModelStore(spark, f"{tmp_path}/store", settings)
    initial_fit = rows_of(store.refresh(make_table_df(spark, "price_bars", rows)))
    feed_df = make_table_df(
        spark,
        "price_bars",
        [*rows, make_bar(8001, "A", weekdays(8)[7], 99.0, days_late=days_late)],
    )
    full_fit = rows_of(
        LinearModelStore(spark, f"{tmp_path}/full", settings).refresh(feed_df)
    )
    assert rows_of(store.refresh(feed_df)) == full_fit != initial_fit


def test_incremental_lookup_refresh_matches_full_recompute(spark, tmp_path, stopping):
    def refresh(tickers: list[str], rows: list[tuple]) -> list[dict]:
        store = LookupStore(spark, str(tmp_path), SHORT)
        return rows_of(
            store.refresh(
                make_tickers_df(spark, tickers),
                make_table_df(spark, "price_bars", rows),
            )
        )

    closes = {f"T{i:02d}": [10.0 + i, 10.0, 10.0, 10.0] for i in range(40)}
    rows, latest_date = bars(closes), weekdays(1)[0]
    refresh(list(closes)[:-1], rows)
    rows += [
        make_bar(10**6, "T05", latest_date, 30.4),
        make_bar(10**6 + 1, "T12", latest_date, None),
        make_bar(10**6 + 2, "T30", latest_date, 40.0),
    ]
    tickers = list(closes)[1:]
    with stopping("lookup"):
        refresh(tickers, rows)
    curves_df = build_feed_curves(
        make_table_df(spark, "price_bars", rows).filter("ticker <> 'T00'"), SHORT
    )
    assert_same_rows(refresh(tickers, rows), rows_of(recommend_many(curves_df, SHORT)))
    rewritten_tickers = column_values(
        rows_of(spark.read.parquet(Table(spark, f"{tmp_path}/lookup").folders()[-1])),
        "ticker",
    )
    assert sorted(int(ticker[1:]) for ticker in rewritten_tickers) == [
        0,
        1,
        4,
        5,
        6,
        11,
        12,
        13,
        20,
        21,
        38,
        39,
    ]
    files_before = set(tmp_path.rglob("*"))
    refresh(tickers, rows)
    assert set(tmp_path.rglob("*")) == files_before


def test_ingest_preserves_file_names_and_reads_hidden_files(spark, tmp_path):
    tickers = ["AA", "A%41", "_U", ".H", "", "A B+C"]
    (tmp_path / "in").mkdir()
    for close, ticker in enumerate(tickers):
        (tmp_path / "in" / f"{ticker}.csv").write_text(
            f"{HEADER}\r\n2024-01-03,1,0,0,{close}\r\nbad"
        )
    result = prices.ingest_folder(spark, f"{tmp_path}/in", str(tmp_path))
    assert [
        row["ticker"]
        for row in sorted(rows_of(result.prices), key=lambda row: row["close_price"])
    ] == tickers
    quarantined = {tuple(row.values()) for row in rows_of(result.quarantine)}
    assert quarantined == {
        (f"{ticker}.csv", 2, "bad", "bad_date") for ticker in tickers
    }


def test_price_files_round_trip_arbitrary_symbols(spark, tmp_path):
    tickers = ["", "AA", "A%41", "_U", "株" * 29, "株" * 300, "株" * 301, "@names"]
    export_dir = prices.write_price_files(
        make_table_df(spark, "price_bars", bars(dict.fromkeys(tickers, [1.0]))),
        str(tmp_path),
    )
    assert len(list(Path(export_dir).glob("*.csv"))) == len(tickers)
    assert sorted(
        column_values(rows_of(prices.read_price_files(spark, export_dir)), "ticker")
    ) == sorted(tickers)


def test_price_adjustment_is_idempotent_and_feeds_downstream_jobs(spark, tmp_path):
    days = weekdays(4)
    feed_df = make_table_df(
        spark, "price_bars", bars(CLOSES | {"SPLIT": [13, 12, 22, 20]})
    )
    corporate_actions = make_corporate_actions(
        ("SPLIT", days[1], (2, 1)),
        ("B", days[0], (0, 1)),
        ("B", days[0], 12.0),
        ("C", days[0], -1.0),
    )
    for _ in range(2):
        result = prices.adjust_prices(
            feed_df,
            make_table_df(spark, "corporate_actions", corporate_actions),
            str(tmp_path),
        )
    assert sorted(column_values(rows_of(result.quarantine), "reason")) == [
        "amount_reaches_price",
        "bad_amount",
        "bad_shares",
    ]
    recommend_result = recommend.recommend_for_target(
        make_tickers_df(spark, [*"ABD", "SPLIT"]),
        result.prices,
        "A",
        f"{tmp_path}/A",
        SHORT,
    )
    assert {
        row["ticker"]: row["ssd"] for row in rows_of(recommend_result.recommendations)
    } == {"SPLIT": 0, "B": 0.01}
    forecast_result = forecast.publish_forecasts(
        None, result.prices, f"{tmp_path}/forecast", ForecastSettings(2, 1)
    )
    assert len(rows_of(forecast_result.documents)) == 5


def test_index_repair_is_atomic_idempotent_and_backs_up_changed_documents(
    spark, run, quirky_dir, tmp_path, stopping
):
    writes_df, feed_df = (
        table(spark, quirky_dir, name) for name in ("index_writes", "price_bars")
    )

    def repair() -> list[dict]:
        repaired_df = index.repair_index(writes_df, feed_df, str(tmp_path))
        return rows_of(
            repaired_df.select("index_name", "doc_type", "doc_no", "action", "doc.*")
        )

    original_rows = rows_of(
        index.restore_index(writes_df, f"{tmp_path}/index", "write_id").read()
    )
    with stopping("index"):
        repair()
    assert_same_rows(
        rows_of(index.open_index(spark, f"{tmp_path}/index").read()), original_rows
    )
    repaired_rows = repair()
    assert_same_rows(repaired_rows, run("repair_forecast_index", quirky_dir))
    changed_write_ids = {
        row["write_id"] for row in read_table_rows(spark, tmp_path, "former/1")
    }
    assert len(changed_write_ids) == sum(
        row["action"] != "kept" for row in repaired_rows
    )
    backup_rows = [
        {name: row[name] for name in original_rows[0]}
        for row in read_table_rows(spark, tmp_path, "former/1")
    ]
    assert_same_rows(
        backup_rows,
        [row for row in original_rows if row["write_id"] in changed_write_ids],
    )
    files_before = set(tmp_path.rglob("*"))
    assert_same_rows(
        repair(), [row | {"action": "kept"} for row in repaired_rows if row["date"]]
    )
    assert set(tmp_path.rglob("*")) == files_before


def test_bulk_deletes_include_only_stale_documents_in_target_index(spark, tmp_path):
    def make_documents_df(*keys: tuple):
        rows = [(*key, ("2025-01-02",)) for key in keys]
        return spark.createDataFrame(
            rows,
            "index_name string, doc_type string, doc_no int, doc struct<date string>",
        )

    def export_deletes(current_df) -> tuple[list[str], dict]:
        export_dir, stale_df = index.write_bulk_deletes(
            published_df, current_df, str(tmp_path)
        )
        reasons = {
            (row["doc_type"], row["doc_no"]): row["reason"] for row in rows_of(stale_df)
        }
        return (
            sorted(row["value"] for row in rows_of(spark.read.text(export_dir))),
            reasons,
        )

    published_df = make_documents_df(
        ("live", "A.csv", 1),
        ("live", "A.csv", 2),
        ("live", 'B".csv', 1),
        ("trial", "A.csv", 2),
    )
    lines, reasons = export_deletes(
        make_documents_df(("live", "A.csv", 1), ("live", "C.csv", 1))
    )
    assert reasons == {("A.csv", 2): "outside_forecast", ('B".csv', 1): "no_forecast"}
    assert lines == [
        '{"delete":{"_index":"live","_type":"A.csv","_id":2}}',
        r'{"delete":{"_index":"live","_type":"B\".csv","_id":1}}',
    ]
    assert export_deletes(make_documents_df()) == ([], {})


@pytest.mark.parametrize(
    "settings", [ForecastSettings.as_written(), ForecastSettings(feature="open_close")]
)
def test_forecast_without_usable_tickers_only_reports_skip_reasons(
    spark, tmp_path, settings
):
    feed_df = make_table_df(spark, "price_bars", bars(CLOSES))
    result = forecast.publish_forecasts(
        make_tickers_df(spark, "AZ"), feed_df, str(tmp_path), settings
    )
    assert rows_of(result.documents) == [] and read_skip_reasons(spark, tmp_path) == {
        "A": "short_history",
        "Z": "no_data",
    }
