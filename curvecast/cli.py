"""Forecast prices and recommend similar tickers from daily bars."""

import argparse
import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from curvecast.jobs import forecast, index, prices, recommend, release, trading
from curvecast.jobs.lookup import LookupStore
from curvecast.jobs.models import LinearModelStore
from curvecast.operators.curves import build_feed_curves
from curvecast.operators.documents import FORECAST_INDEX, RECOMMENDATION_INDEX
from curvecast.operators.examples import build_feed_examples
from curvecast.operators.linear import linear_forecast
from curvecast.operators.price_files import (
    validate_lines,
    deduplicate_file_bars,
    listed_tickers,
)
from curvecast.operators.recommend import requested_tickers
from curvecast.operators.trading import PairSettings
from curvecast.plans.catalog import ANALYSES
from curvecast.session import build_session
from curvecast.settings import BOTH_PRICES, ForecastSettings, RecommendSettings
from curvecast.sinks.delivery import HttpService, Sender, make_folder_sender
from curvecast.sinks.tables import Table
from curvecast.sources.files import read_lines, read_ticker_list
from curvecast.sources.tables import read_table

Command = Callable[[SparkSession, Namespace], int | None]

_STREAMING_JOBS = [
    name.removeprefix("stream_") for name in ANALYSES if name.startswith("stream_")
]

_OPTIONS = {
    "analysis": {
        "choices": list(ANALYSES),
        "metavar": "analysis",
        "help": "one of: %(choices)s",
    },
    "job": {"choices": _STREAMING_JOBS},
    "target": {"help": "the symbol to recommend for"},
    "--tickers": {
        "required": True,
        "help": "the ticker list: a CSV file, or its lines as *.parquet",
    },
    "--prices": {
        "required": True,
        "help": "a folder of <ticker>.csv files, or their lines as *.parquet",
    },
    "--folder": {"required": True, "help": "a folder of <ticker>.csv files"},
    "--feed": {"required": True, "help": "the bar feed, in Parquet"},
    "--adjusted": {
        "required": True,
        "help": "the prices folder of an adjust-prices run",
    },
    "--actions": {
        "required": True,
        "help": "the notices of splits and dividends, in Parquet",
    },
    "--writes": {
        "required": True,
        "help": "the log of writes to the search index, in Parquet",
    },
    "--requests": {"required": True, "help": "the request log, in Parquet"},
    "--watchlist": {"required": True, "help": "the saved targets, in Parquet"},
    "--documents": {"required": True, "help": "the index folder of a forecast run"},
    "--url": {"required": True, "help": "the address of the search service"},
    "--data": {
        "required": True,
        "help": "a folder that holds each table as <name>.parquet",
    },
    "--out": {
        "required": True,
        "help": "the folder to write to; give the same one to rerun or resume",
    },
    "--save": {
        "help": "a new folder for the whole result, in Parquet; without it the first rows are shown"
    },
    "--target": {"help": "the symbol, for those that are about a single one"},
    "--index": {
        "help": f"the index to publish to, by default {FORECAST_INDEX} or {RECOMMENDATION_INDEX}"
    },
    "--outbox": {"help": "a folder to hand the bulk requests over to, one file each"},
    "--train-len": {
        "type": int,
        "default": ForecastSettings.train_len,
        "help": "bars to train on",
    },
    "--score-len": {
        "type": int,
        "default": ForecastSettings.score_len,
        "help": "bars to forecast",
    },
    "--feature": {
        "choices": ["close", "open"],
        "default": ForecastSettings.feature,
        "help": "the price to learn from",
    },
    "--both-prices": {
        "dest": "feature",
        "action": "store_const",
        "const": BOTH_PRICES,
        "help": "learn from both",
    },
    "--as-written": {
        "action": "store_true",
        "help": "use the legacy alignment and gradient descent",
    },
    "--window": {
        "type": int,
        "default": RecommendSettings.window,
        "help": "bars to compare",
    },
    "--count": {
        "type": int,
        "default": RecommendSettings.shortlist,
        "help": "closest tickers to keep",
    },
    "--formation-len": {
        "type": int,
        "default": PairSettings.formation_len,
        "help": "bars to form the pairs on",
    },
    "--trading-len": {
        "type": int,
        "default": PairSettings.trading_len,
        "help": "bars to trade",
    },
    "--entry-sds": {
        "type": float,
        "default": PairSettings.entry_sds,
        "help": "the divergence that opens a trade",
    },
    "--span": {
        "type": int,
        "default": RecommendSettings.window,
        "help": "bars to average over",
    },
}
_FORECAST_OPTIONS = (
    "--train-len",
    "--score-len",
    "--feature",
    "--both-prices",
    "--as-written",
)
_RECOMMEND_OPTIONS = ("--window", "--count")

# Exactly one of these must be given.
_PRICE_SOURCE_OPTIONS = "--prices|--feed|--adjusted"

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _listed(spark: SparkSession, args: Namespace) -> DataFrame:
    if _is_parquet(args.tickers):
        return listed_tickers(read_table(spark, "ticker_lines", args.tickers))
    return read_ticker_list(spark, args.tickers).distinct()


def _lines(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        read_table(spark, "price_lines", args.prices)
        if _is_parquet(args.prices)
        else read_lines(spark, args.prices)
    )


def _read_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_table(spark, "price_bars", args.feed)


def _read_prices(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.adjusted:
        return Table(spark, args.adjusted).read()
    return _read_feed(spark, args) if args.feed else _lines(spark, args)


def _create_sender(spark: SparkSession, args: Namespace) -> Sender | None:
    return make_folder_sender(spark, args.outbox) if args.outbox else None


def _exit_code(deliveries: DataFrame | None) -> int:
    """Return 1 if any batch delivery failed, otherwise 0."""
    if failed_count := deliveries and deliveries.filter("status = 'failed'").count():
        print(
            f"{failed_count} batches were not delivered; run the command again to hand them over"
        )
    return int(bool(failed_count))


def _settings(
    args: Namespace,
) -> ForecastSettings | RecommendSettings | PairSettings | None:
    if "entry_sds" in args:
        return PairSettings(args.formation_len, args.trading_len, args.entry_sds)
    if "train_len" in args:
        factory = (
            ForecastSettings.as_written
            if getattr(args, "as_written", False)
            else ForecastSettings
        )
        return factory(args.train_len, args.score_len, feature=args.feature)
    return RecommendSettings(args.window, args.count) if "window" in args else None


def _run_analysis(
    name: str, spark: SparkSession, args: Namespace, **options
) -> DataFrame:
    analysis = ANALYSES[name]
    if args.target is not None:
        if "target" not in inspect.signature(analysis).parameters:
            raise SystemExit(f"{name} covers all tickers and takes no --target")
        options["target"] = args.target
    return analysis(spark, args.data, **options)


@_register_command(
    "forecast",
    "--tickers",
    _PRICE_SOURCE_OPTIONS,
    "--out",
    "--index",
    "--outbox",
    *_FORECAST_OPTIONS,
)
def _forecast(spark: SparkSession, args: Namespace) -> int:
    """Train four regressors per ticker, forecast with the best and publish search documents."""
    tickers = _listed(spark, args)
    bars = _read_prices(spark, args)
    index_name = args.index or FORECAST_INDEX
    result = forecast.publish_forecasts(
        tickers, bars, args.out, args.settings, index_name, _create_sender(spark, args)
    )
    print(
        f"published {result.documents.count()} documents, skipped {result.skipped.count()} tickers"
    )
    return _exit_code(result.deliveries)


@_register_command(
    "compare-models", "--tickers", _PRICE_SOURCE_OPTIONS, "--out", *_FORECAST_OPTIONS
)
def _compare_models(spark: SparkSession, args: Namespace) -> None:
    """Train four regressors per ticker and report their errors."""
    forecast.compare_models(
        _listed(spark, args), _read_prices(spark, args), args.out, args.settings
    ).scores.show()


@_register_command(
    "refresh-models", "--feed", "--out", "--train-len", "--score-len", "--feature"
)
def _refresh_models(spark: SparkSession, args: Namespace) -> None:
    """Refit the stored linear models for tickers whose bars have changed."""
    print(
        f"{LinearModelStore(spark, args.out, args.settings).refresh(_read_feed(spark, args)).count()} lines are up to date"
    )


@_register_command(
    "recommend",
    "target",
    "--tickers",
    _PRICE_SOURCE_OPTIONS,
    "--out",
    *_RECOMMEND_OPTIONS,
)
def _recommend(spark: SparkSession, args: Namespace) -> int:
    """Print the tickers whose returns are most similar to the target's, closest in price first."""
    tickers = _listed(spark, args)
    bars = _read_prices(spark, args)
    result = recommend.recommend_for_target(
        tickers, bars, args.target, args.out, args.settings
    )
    for peer in sorted(result.recommendations.collect(), key=lambda row: row["rank"]):
        print(peer["ticker"])
    return int(result.status != "ok")


@_register_command(
    "answer-requests",
    "--requests",
    "--tickers",
    _PRICE_SOURCE_OPTIONS,
    "--out",
    *_RECOMMEND_OPTIONS,
)
def _answer_requests(spark: SparkSession, args: Namespace) -> None:
    """Process all pending requests in the request log."""
    requests = read_table(spark, "rec_requests", args.requests)
    bars = _read_prices(spark, args)
    responses = recommend.answer_requests(
        requests, _listed(spark, args), bars, args.out, args.settings
    )
    responses.groupBy("status").count().show()


@_register_command(
    "watchlist", "--watchlist", _PRICE_SOURCE_OPTIONS, "--out", *_RECOMMEND_OPTIONS
)
def _watchlist(spark: SparkSession, args: Namespace) -> None:
    """Generate recommendations for each watchlist target using its own settings."""
    watchlist = read_table(spark, "watch_targets", args.watchlist)
    bars = _read_prices(spark, args)
    recommend.run_watchlist(watchlist, bars, args.out, args.settings).groupBy(
        "status"
    ).count().show()


@_register_command(
    "recommend-all", "--tickers", _PRICE_SOURCE_OPTIONS, "--out", *_RECOMMEND_OPTIONS
)
def _recommend_all(spark: SparkSession, args: Namespace) -> None:
    """Precompute every listed ticker's recommendations into a lookup table."""
    lookup = recommend.build_lookup_table(
        _listed(spark, args), _read_prices(spark, args), args.out, args.settings
    )
    print(f"stored {lookup.count()} recommendations")


@_register_command(
    "answer-all",
    "--tickers",
    "--watchlist",
    _PRICE_SOURCE_OPTIONS,
    "--out",
    *_RECOMMEND_OPTIONS,
)
def _build_answer_table(spark: SparkSession, args: Namespace) -> None:
    """Build a single lookup table covering all listed tickers and watchlist targets, with per-target settings."""
    watchlist = read_table(spark, "watch_targets", args.watchlist)
    bars = _read_prices(spark, args)
    lookup = recommend.build_answer_table(
        _listed(spark, args), bars, watchlist, args.out, args.settings
    )
    lookup.groupBy("status").count().show()


@_register_command(
    "refresh-recommendations", "--tickers", "--feed", "--out", *_RECOMMEND_OPTIONS
)
def _refresh_recommendations(spark: SparkSession, args: Namespace) -> None:
    """Recompute only the stored recommendations affected by new bars."""
    lookup = LookupStore(spark, args.out, args.settings).refresh(
        _listed(spark, args), _read_feed(spark, args)
    )
    print(f"{lookup.count()} recommendations are up to date")


@_register_command(
    "publish-recommendations",
    "--tickers",
    _PRICE_SOURCE_OPTIONS,
    "--out",
    "--index",
    "--outbox",
    *_RECOMMEND_OPTIONS,
)
def _publish_recommendations(spark: SparkSession, args: Namespace) -> int:
    """Write every listed ticker's recommendations as bulk documents and print the output directory."""
    tickers = _listed(spark, args)
    bars = _read_prices(spark, args)
    sender = _create_sender(spark, args)
    index_name = args.index or RECOMMENDATION_INDEX
    folder, deliveries = recommend.publish_recommendations(
        tickers, bars, args.out, args.settings, index_name, sender
    )
    print(folder)
    return _exit_code(deliveries)


@_register_command(
    "release", "--tickers", "--feed", "--actions", "--out", *_RECOMMEND_OPTIONS
)
def _release(spark: SparkSession, args: Namespace) -> None:
    """Publish every listed ticker's recommendations and next-session forecast as one release."""
    actions = read_table(spark, "corporate_actions", args.actions)
    result = release.publish_release(
        _listed(spark, args), _read_feed(spark, args), actions, args.out, args.settings
    )
    print(
        f"released {result.outlook.count()} tickers, skipped {result.skipped.count()}"
    )


@_register_command(
    "trade-forecasts",
    _PRICE_SOURCE_OPTIONS,
    "--out",
    "--train-len",
    "--score-len",
    "--feature",
)
def _trade_forecasts(spark: SparkSession, args: Namespace) -> None:
    """Backtest daily trading on the forecasts and show the portfolio's most recent days."""
    result = trading.trade_forecasts(_read_prices(spark, args), args.out, args.settings)
    result.portfolio.orderBy("trade_date", ascending=False).show()


@_register_command(
    "trade-pairs",
    _PRICE_SOURCE_OPTIONS,
    "--out",
    "--formation-len",
    "--trading-len",
    "--entry-sds",
)
def _trade_pairs(spark: SparkSession, args: Namespace) -> None:
    """Backtest pairs trading on similar tickers and show the mean profit."""
    result = trading.trade_pairs(_read_prices(spark, args), args.out, args.settings)
    result.trades.groupBy("converged").agg({"*": "count", "profit": "avg"}).show()


@_register_command("indicators", "--feed", "--out", "--span")
def _indicators(spark: SparkSession, args: Namespace) -> None:
    """Store every bar's moving averages, volatility and momentum."""
    result = prices.write_indicators(_read_feed(spark, args), args.out, args.span)
    print(
        f"measured {result.prices.count()} bars, quarantined {result.quarantine.count()}"
    )


@_register_command("adjust-prices", "--feed", "--actions", "--out")
def _adjust_prices(spark: SparkSession, args: Namespace) -> None:
    """Adjust the feed's full price history for splits and dividends."""
    result = prices.adjust_prices(
        _read_feed(spark, args),
        read_table(spark, "corporate_actions", args.actions),
        args.out,
    )
    print(
        f"adjusted {result.prices.count()} bars, quarantined {result.quarantine.count()} actions"
    )


@_register_command("ingest", "--folder", "--out")
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load price files into a typed table, quarantining invalid lines."""
    result = prices.ingest_folder(spark, args.folder, args.out)
    print(
        f"loaded {result.prices.count()} bars, quarantined {result.quarantine.count()} lines"
    )


@_register_command("merge-feed", "--prices", "--feed", "--out")
def _merge_feed(spark: SparkSession, args: Namespace) -> None:
    """Merge the feed into a price table initialized from the price files."""
    table = prices.PriceTable(spark, args.out)
    if not table.exists():
        table.start_from(deduplicate_file_bars(validate_lines(_lines(spark, args))))
    table.merge(_read_feed(spark, args))
    table.read().groupBy("origin").count().show()


@_register_command("rebuild-files", "--feed", "--out")
def _rebuild_files(spark: SparkSession, args: Namespace) -> None:
    """Write the feed as one price file per ticker and print the output directory."""
    print(prices.write_price_files(_read_feed(spark, args), args.out))


@_register_command(
    "export-forecasts", "--feed", "--out", "--train-len", "--score-len", "--feature"
)
def _export_forecasts(spark: SparkSession, args: Namespace) -> None:
    """Write each ticker's linear forecast as a CSV file and print the output directory."""
    print(
        forecast.write_forecast_files(
            linear_forecast(
                build_feed_examples(_read_feed(spark, args), args.settings)
            ),
            args.out,
        )
    )


@_register_command(
    "export-recommendations", "--requests", "--feed", "--out", *_RECOMMEND_OPTIONS
)
def _export_recommendations(spark: SparkSession, args: Namespace) -> None:
    """Write a recommendation file for every requested ticker and print the output directory."""
    targets = requested_tickers(read_table(spark, "rec_requests", args.requests))
    curves = build_feed_curves(_read_feed(spark, args), args.settings)
    print(
        recommend.write_recommendation_files(curves, args.out, args.settings, targets)
    )


@_register_command("export-bulk", "--documents", "--out")
def _export_bulk(spark: SparkSession, args: Namespace) -> None:
    """Write published documents as bulk JSON files and print the output directory."""
    print(
        index.write_bulk_files(index.open_index(spark, args.documents).read(), args.out)
    )


@_register_command("repair-index", "--writes", "--feed", "--out")
def _repair_index(spark: SparkSession, args: Namespace) -> None:
    """Repair the index built from a write log, backing up updated and deleted documents."""
    writes = read_table(spark, "index_writes", args.writes)
    index.repair_index(writes, _read_feed(spark, args), args.out).groupBy(
        "action"
    ).count().show()


@_register_command("deliver", "--documents", "--url", "--out")
def _deliver(spark: SparkSession, args: Namespace) -> int:
    """Send published documents to a search service, retrying rejected documents."""
    deliveries = index.deliver_documents(
        index.open_index(spark, args.documents).read(), HttpService(args.url), args.out
    )
    failed_count = deliveries.filter("status = 'failed'").count()
    print(
        f"delivered {deliveries.count() - failed_count} documents, {failed_count} failed"
    )
    return int(failed_count > 0)


@_register_command("stream", "job", "--data", "--out", "--target")
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that have arrived since its last run."""
    _run_analysis(f"stream_{args.job}", spark, args, out=args.out).show()


@_register_command("analyse", "analysis", "--data", "--save", "--target")
def _analyse(spark: SparkSession, args: Namespace) -> None:
    """Run a named analysis over a data directory."""
    result = _run_analysis(args.analysis, spark, args)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = argparse.ArgumentParser(prog="curvecast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            if "|" in option:
                exclusive_group = subparser.add_mutually_exclusive_group(required=True)
                for alternative in option.split("|"):
                    exclusive_group.add_argument(
                        alternative, help=_OPTIONS[alternative]["help"]
                    )
            else:
                subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    try:
        args.settings = _settings(args)
    except ValueError as exc:
        parser.error(str(exc))
    return args.run(SparkSession.getActiveSession() or build_session(), args) or 0
