"""Tests for delivery batching, receipts and retries. Senders and services are stubbed, so no network is used."""

import io
import json
from datetime import datetime
from urllib.error import HTTPError, URLError

import pytest

from curvecast import ForecastSettings, RecommendSettings
from curvecast.jobs.forecast import publish_forecasts
from curvecast.jobs.index import deliver_documents, replay_writes
from curvecast.jobs.recommend import publish_recommendations
from curvecast.plans.inputs import read_published_documents
from curvecast.sinks.delivery import HttpService, RetryPolicy, make_folder_sender
from tests.compare import column_values, grouped, rows_of
from tests.market import make_price_lines, make_table_df, make_tickers_df, random_walk

NO_BACKOFF = RetryPolicy(attempts=3, pause_seconds=0)


def writes(spark, **counts_by_ticker: int):
    """Build synthetic index writes whose ``trueprice`` is their sequence number within the ticker."""
    rows = [
        (
            10_000 * ticker_idx + i,
            "forecasts",
            f"{ticker}.csv",
            i % 89 + 1,
            {"trueprice": i},
            datetime(2025, 1, 1),
        )
        for ticker_idx, (ticker, count) in enumerate(counts_by_ticker.items())
        for i in range(count)
    ]
    return make_table_df(spark, "index_writes", rows[::-1] + rows[:5])


def make_logging_sender(log_path, fail_at: tuple[str, int] | None = None):
    def send(index_name: str, doc_type: str, batch_no: int, payload: str) -> None:
        if (doc_type, batch_no) == fail_at:
            raise ConnectionError("the line went dead")
        with open(log_path, "a") as file:
            file.write(f"{doc_type}:{batch_no}\n")

    return send


def test_writes_are_split_into_ordered_batches_of_180(spark, tmp_path):
    sender = make_folder_sender(spark, f"{tmp_path}/outbox")
    batches = rows_of(
        replay_writes(writes(spark, A=89, B=180, C=181, D=361), sender, str(tmp_path))
    )
    batch_sizes = {
        doc_type: column_values(rows, "n_writes").tolist()
        for doc_type, rows in grouped(batches, "doc_type", "batch_no").items()
    }
    assert batch_sizes == {
        "A.csv": [89],
        "B.csv": [180],
        "C.csv": [180, 1],
        "D.csv": [180, 180, 1],
    }
    lines = "".join(
        file.read_text() for file in sorted(tmp_path.glob("outbox/*D.csv*"))
    ).splitlines()
    assert json.loads(lines[0]) == {
        "index": {"_index": "forecasts", "_type": "D.csv", "_id": 1}
    }
    assert [json.loads(body)["trueprice"] for body in lines[1::2]] == list(range(361))


def test_receipts_are_flushed_before_task_completes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("curvecast.sinks.delivery._RECEIPTS_PER_FILE", 2)

    def sender(index_name: str, doc_type: str, batch_no: int, payload: str) -> None:
        with open(tmp_path / "seen", "a") as file:
            file.write(f"{len(list(tmp_path.glob('receipts/*.json')))}\n")

    replay_writes(writes(spark, A=800), sender, str(tmp_path))
    assert (tmp_path / "seen").read_text().split() == ["0", "0", "1", "1", "2"]


def test_restart_sends_only_batches_without_a_receipt(spark, tmp_path):
    log_path = tmp_path / "sent"
    output_dir = str(tmp_path)
    with pytest.raises(Exception, match="the line went dead"):
        replay_writes(
            writes(spark, A=600),
            make_logging_sender(log_path, fail_at=("A.csv", 2)),
            output_dir,
        )
    assert log_path.read_text().split() == ["A.csv:0", "A.csv:1"]
    replay_writes(writes(spark, A=600), make_logging_sender(log_path), output_dir)
    assert log_path.read_text().split()[2:] == ["A.csv:2", "A.csv:3"]
    replay_writes(writes(spark, A=601), make_logging_sender(log_path), output_dir)
    assert log_path.read_text().split()[4:] == ["A.csv:3"]


def test_retries_only_documents_with_transient_errors(spark, tmp_path):
    status_codes_by_key = {
        "A:1": [201],
        "A:2": [429, 503, 200],
        "A:3": [400],
        "A:4": [429, 429, 429],
    }

    def fake_service(payload: str):
        codes = [
            status_codes_by_key[json.loads(action)["index"]["_id"]].pop(0)
            for action in payload.splitlines()[::2]
        ]
        return [(code, "refused" if code >= 400 else None) for code in codes]

    outcomes = rows_of(
        deliver_documents(
            writes(spark, A=4).distinct(), fake_service, str(tmp_path), NO_BACKOFF
        )
    )
    assert {
        row["doc_key"]: (row["status"], row["attempts"], row["error"])
        for row in outcomes
    } == {
        "A:1": ("delivered", 1, None),
        "A:2": ("delivered", 3, None),
        "A:3": ("failed", 1, "refused"),
        "A:4": ("failed", 3, "refused"),
    }


@pytest.mark.parametrize(
    ("code", "outcome"),
    [(None, ("delivered", 2)), (502, ("delivered", 2)), (401, ("failed", 1))],
)
def test_request_level_errors_are_retried_only_if_transient(
    spark, tmp_path, code, outcome
):
    requested_urls = []

    def fake_urlopen(request, timeout):
        requested_urls.append(request.full_url)
        if requested_urls == ["http://search.invalid/_bulk"]:
            raise (
                HTTPError(request.full_url, code, "no", {}, None)
                if code
                else URLError("unreachable")
            )
        items = [{"index": {"status": 201}}] * (request.data.count(b"\n") // 2)
        return io.BytesIO(json.dumps({"items": items}).encode())

    service = HttpService("http://search.invalid/", open_request=fake_urlopen)
    (row,) = rows_of(
        deliver_documents(
            writes(spark, A=1).distinct(), service, str(tmp_path), NO_BACKOFF
        )
    )
    assert (row["status"], row["attempts"]) == outcome


@pytest.mark.parametrize(
    "reply",
    [b"<html>", b"{}", b'{"items": []}', b'{"items": [{"index": {"status": "ok"}}]}'],
)
def test_malformed_response_is_recorded_as_failure(spark, tmp_path, reply):
    service = HttpService(
        "http://search.invalid", open_request=lambda request, timeout: io.BytesIO(reply)
    )
    (row,) = rows_of(
        deliver_documents(
            writes(spark, A=1).distinct(), service, str(tmp_path), NO_BACKOFF
        )
    )
    assert (row["status"], row["attempts"]) == (
        "failed",
        3,
    ) and "unreadable reply" in row["error"]


def test_outage_stops_retries_after_first_batch_and_marks_all_documents_failed(
    spark, run, sample_dir, tmp_path
):
    def unavailable_service(payload: str):
        raise ConnectionRefusedError

    outcomes = rows_of(
        deliver_documents(
            read_published_documents(spark, sample_dir).coalesce(1),
            unavailable_service,
            str(tmp_path),
            NO_BACKOFF,
        )
    )
    assert sorted(column_values(outcomes, "doc_key")) == sorted(
        column_values(run("export_bulk_documents", sample_dir), "doc_key")
    )
    assert (
        set(column_values(outcomes, "status")) == {"failed"}
        and sum(column_values(outcomes, "attempts") > 1) == 180
    )


def test_forecast_job_delivers_every_batch_despite_failures_and_interruption(
    spark, tmp_path, stopping
):
    log_path = tmp_path / "sent"
    logging_sender = make_logging_sender(tmp_path / "sent")
    bad_responses = {
        ("B.csv", 0): "not a reply",
        ("B.csv", 1): [(201, None)] * 19,
        ("C.csv", 1): [(400, "refused")] * 20,
    }

    def flaky_sender(index_name: str, doc_type: str, batch_no: int, payload: str):
        if (doc_type, batch_no) == ("A.csv", 0):
            raise ConnectionError("the line went dead")
        return bad_responses.get((doc_type, batch_no)) or logging_sender(
            index_name, doc_type, batch_no, payload
        )

    def publish(sender) -> dict[str, str]:
        lines_df = make_table_df(
            spark,
            "price_lines",
            make_price_lines({ticker: random_walk(ticker, 230) for ticker in "ABC"}),
        )
        result = publish_forecasts(
            make_tickers_df(spark, "ABC"),
            lines_df,
            str(tmp_path),
            ForecastSettings(20, 200),
            sender=sender,
        )
        return {
            f"{row['doc_type']}:{row['batch_no']}": row["status"]
            for row in rows_of(result.deliveries)
        }

    initial_statuses = publish(flaky_sender)
    assert {
        batch for batch, status in initial_statuses.items() if status == "delivered"
    } == {"A.csv:1", "C.csv:0"}
    with stopping("deliveries"):
        publish(logging_sender)
    assert publish(logging_sender) == dict.fromkeys(initial_statuses, "delivered")
    assert (
        sorted(log_path.read_text().split()) == sorted(initial_statuses)
        and len(initial_statuses) == 6
    )


def test_recommendations_are_delivered_in_rank_order_when_changed(spark, tmp_path):
    def sender(index_name: str, target: str, batch_no: int, payload: str) -> None:
        with open(tmp_path / target, "a") as file:
            file.write(
                "".join(
                    json.loads(body)["ticker"] for body in payload.splitlines()[1::2]
                )
                + "\n"
            )

    lines_df = make_table_df(
        spark,
        "price_lines",
        make_price_lines({"A": [1, 1, 1], "B": [9, 9, 9], "C": [2, 2, 2]}),
    )
    for tickers in ("ABC", "ABC", "AB", "ABC"):
        publish_recommendations(
            make_tickers_df(spark, tickers),
            lines_df,
            str(tmp_path),
            RecommendSettings(2),
            sender=sender,
        )
    assert (tmp_path / "A").read_text().split() == ["CB", "B", "CB"]
