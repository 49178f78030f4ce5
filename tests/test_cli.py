"""End-to-end CLI tests that read and write real files."""

import itertools
from pathlib import Path

import pytest

from curvecast.cli import main
from curvecast.plans.catalog import ANALYSES
from tests.market import bars, make_price_lines, random_walk, write_market

CLOSES = {
    "A": random_walk(1, 30),
    "TWIN": random_walk(1, 30),
    "BRK.B": random_walk(2, 30),
}


@pytest.fixture
def curvecast(spark, tmp_path, capsys):
    """Return a CLI runner that expands ``{dir}`` to a directory with a ticker list, price files and all tables."""
    (tmp_path / "list.csv").write_text("A\nTWIN,Made Up Inc.\nBRK.B\nNONE\n")
    (tmp_path / "files").mkdir()
    for file_name, lines in itertools.groupby(
        make_price_lines(CLOSES), lambda line: line[0]
    ):
        (tmp_path / "files" / file_name).write_text(
            "".join(f"{text}\n" for _, _, text in lines)
        )
    feed_rows = bars(CLOSES)
    requests = [(1, feed_rows[0][-1], 1, "A")]
    write_market(
        tmp_path,
        {
            "price_bars": feed_rows,
            "rec_requests": requests,
            "watch_targets": [(1, "A", 5, 1)],
        },
    )

    def run_cli(command: str, exit_code: int = 0) -> str:
        assert main(command.format(dir=tmp_path).split()) == exit_code
        return capsys.readouterr().out.strip()

    return run_cli


FILE_INPUT_ARGS = "--tickers {dir}/list.csv --prices {dir}/files --out {dir}/out"
FEED_INPUT_ARGS = "--feed {dir}/price_bars.parquet --out {dir}/out"
CORPORATE_ACTION_ARGS = (
    "--tickers {dir}/list.csv --actions {dir}/corporate_actions.parquet"
)


def test_forecast_in_default_and_legacy_modes_then_bulk_export(curvecast):
    command = f"forecast {FILE_INPUT_ARGS} --train-len 12 --score-len 10"
    assert curvecast(command) == "published 30 documents, skipped 1 tickers"
    assert (
        curvecast(f"{command} --as-written --index legacy")
        == "published 27 documents, skipped 1 tickers"
    )
    export_dir = Path(
        curvecast("export-bulk --documents {dir}/out/index --out {dir}/bulk")
    )
    assert sum(
        file.read_text().count("\n") for file in export_dir.glob("part-*")
    ) == 2 * (30 + 27)


def test_deliver_fails_if_a_document_is_rejected(curvecast, monkeypatch):
    def fake_service(payload: str):
        return [
            (400 if '"A:1"' in action else 201, None)
            for action in payload.splitlines()[::2]
        ]

    monkeypatch.setattr("curvecast.cli.HttpService", lambda url: fake_service)
    curvecast(f"forecast {FILE_INPUT_ARGS} --train-len 5 --score-len 2")
    command = "deliver --documents {dir}/out/index --url http://search.invalid --out {dir}/sent"
    assert curvecast(command, exit_code=1) == "delivered 5 documents, 1 failed"


def test_recommend_from_adjusted_prices(curvecast):
    adjust_command = (
        f"adjust-prices {FEED_INPUT_ARGS} --actions {{dir}}/corporate_actions.parquet"
    )
    assert curvecast(adjust_command) == "adjusted 90 bars, quarantined 0 actions"
    options = "--tickers {dir}/list.csv --adjusted {dir}/out/prices --out {dir}/peers --window 20 --count 1"
    assert curvecast(f"recommend A {options}") == "TWIN"


def test_recommend_from_rebuilt_files(curvecast):
    rebuilt_dir = curvecast(
        "rebuild-files --feed {dir}/price_bars.parquet --out {dir}/rebuilt"
    )
    options = f"{FILE_INPUT_ARGS} --prices {rebuilt_dir} --window 20 --count 1"
    assert curvecast(f"recommend A {options}") == "TWIN"
    assert curvecast(f"recommend NONE {options}", exit_code=1) == ""


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (
            f"compare-models {FILE_INPUT_ARGS} --train-len 12 --score-len 10",
            "best_model",
        ),
        (
            f"answer-requests {FILE_INPUT_ARGS} --requests {{dir}}/rec_requests.parquet --window 9",
            "ok|",
        ),
        (
            f"watchlist {FEED_INPUT_ARGS} --watchlist {{dir}}/watch_targets.parquet",
            "ok|",
        ),
        (
            f"recommend-all {FEED_INPUT_ARGS} --tickers {{dir}}/list.csv --window 9",
            "stored 6 recommendations",
        ),
        (
            f"refresh-models {FEED_INPUT_ARGS} --train-len 5 --score-len 5",
            "3 lines are up to date",
        ),
        (f"recommend-all {FILE_INPUT_ARGS} --window 9", "stored 6 recommendations"),
        (
            "watchlist --prices {dir}/files --out {dir}/out --watchlist {dir}/watch_targets.parquet",
            "ok|",
        ),
        (
            f"answer-all {FILE_INPUT_ARGS} --watchlist {{dir}}/watch_targets.parquet --window 9",
            "ok|    4|",
        ),
        (
            f"refresh-recommendations {FEED_INPUT_ARGS} --tickers {{dir}}/list.csv --window 9",
            "6 recommendations",
        ),
        (
            f"publish-recommendations {FILE_INPUT_ARGS} --window 9 --outbox {{dir}}/outbox",
            "/out/files/v000001",
        ),
        (
            f"forecast {FILE_INPUT_ARGS} --train-len 9 --score-len 2 --both-prices --outbox {{dir}}/outbox",
            "published 6",
        ),
        (
            f"repair-index {FEED_INPUT_ARGS} --writes {{dir}}/index_writes.parquet",
            "action",
        ),
        (f"merge-feed {FEED_INPUT_ARGS} --prices {{dir}}/files", "replaced|"),
        (
            f"export-forecasts {FEED_INPUT_ARGS} --train-len 5 --score-len 5",
            "/out/v000001",
        ),
        (
            f"export-recommendations {FEED_INPUT_ARGS} --requests {{dir}}/rec_requests.parquet --window 9",
            "/out/v000001",
        ),
        (
            f"release {FEED_INPUT_ARGS} {CORPORATE_ACTION_ARGS} --window 9",
            "released 3 tickers, skipped 1",
        ),
        (f"trade-forecasts {FEED_INPUT_ARGS} --train-len 9 --score-len 3", "drawdown"),
        (
            f"trade-pairs {FEED_INPUT_ARGS} --formation-len 9 --trading-len 9 --entry-sds 0.5",
            "avg(profit)",
        ),
        (f"indicators {FEED_INPUT_ARGS} --span 5", "measured 90 bars, quarantined 0"),
        (
            "ingest --folder {dir}/files --out {dir}/out",
            "loaded 90 bars, quarantined 0 lines",
        ),
        ("stream current_bars --data {dir} --out {dir}/out", "close_price"),
        ("analyse similarity_report --data {dir} --target A", "diff_var_norm"),
    ],
)
def test_command(curvecast, command, expected):
    assert expected in curvecast(command)


@pytest.mark.parametrize(
    "command",
    [
        f"recommend A {FILE_INPUT_ARGS} --window 1",
        "analyse fit_tree --data . --target A",
    ],
)
def test_rejects_invalid_arguments(curvecast, command):
    with pytest.raises(SystemExit):
        curvecast(command)


def test_every_analysis_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "analyses.md").read_text()
    assert [
        name
        for name, analysis in ANALYSES.items()
        if f"| `{name}` | {analysis.__doc__} |" not in docs_text
    ] == []
