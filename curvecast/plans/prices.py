"""Price ingestion, merge, export and data quality plans."""

from pyspark.sql import DataFrame, SparkSession

from curvecast.jobs import prices as jobs
from curvecast.operators import actions, quality
from curvecast.operators.price_files import (
    validate_lines,
    deduplicate_file_bars,
    get_quarantined_lines,
)
from curvecast.plans.inputs import feed, listed, notices, price_lines
from curvecast.session import checkpoint, new_scratch_path
from curvecast.sources.tables import table


def _load_file_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_file_bars(validate_lines(price_lines(spark, data_dir)))


def ingest_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archived price files and ingest them into a typed table, quarantining invalid lines."""
    output_dir = new_scratch_path(spark, "ingest")
    files_dir = jobs.unpack_files(price_lines(spark, data_dir), f"{output_dir}/files")
    return jobs.ingest_folder(spark, files_dir, output_dir).prices.drop(
        "line_no", "n_lines"
    )


def quarantined_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that ingestion would reject, with raw text and reason, for the data provider to fix."""
    validated_df = checkpoint(validate_lines(price_lines(spark, data_dir)))
    return get_quarantined_lines(
        validated_df,
        checkpoint(deduplicate_file_bars(validated_df).filter("n_lines > 1")),
    )


def merge_price_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a price table from the files and merge in the feed, handling corrections and duplicates."""
    price_table = jobs.PriceTable(spark, new_scratch_path(spark, "prices"))
    price_table.start_from(_load_file_bars(spark, data_dir))
    price_table.merge(feed(spark, data_dir))
    return price_table.read()


def adjust_price_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each ticker's full history for splits and dividends and write it to a table for downstream jobs."""
    return jobs.adjust_prices(
        feed(spark, data_dir),
        notices(spark, data_dir),
        new_scratch_path(spark, "adjusted"),
    ).prices


def price_indicators_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write moving averages, volatility and momentum for each bar, for use in charts and as additional features."""
    return jobs.write_indicators(
        feed(spark, data_dir), new_scratch_path(spark, "indicators")
    ).prices


def rebuild_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's current bars as one price file per ticker, and read the files back."""
    files_dir = jobs.write_price_files(
        feed(spark, data_dir), new_scratch_path(spark, "price-files")
    )
    return jobs.read_price_files(spark, files_dir)


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived ticker list and report listed symbols without prices and unlisted symbols with prices."""
    output_dir = new_scratch_path(spark, "universe")
    # Prepend a newline to each line so that the first symbol in a file keeps any leading byte order mark.
    table(spark, data_dir, "ticker_lines").selectExpr(
        "chr(10) || line_text"
    ).write.text(f"{output_dir}/list")
    universe_df = jobs.load_universe(
        spark, f"{output_dir}/list", f"{output_dir}/tickers"
    )
    return quality.source_coverage_report(
        universe_df, price_lines(spark, data_dir), feed(spark, data_dir)
    )


def rejected_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed tickers excluded from forecasts and recommendations, with the reason and first invalid line."""
    return jobs.write_rejects(
        listed(spark, data_dir),
        price_lines(spark, data_dir),
        new_scratch_path(spark, "rejects"),
    )


def price_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file against the jobs' assumptions: a header, valid fields, no duplicates and descending dates."""
    return quality.audit_files(price_lines(spark, data_dir))


def reconcile_files_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates with mismatches between the price files and the feed."""
    return quality.find_source_mismatches(
        _load_file_bars(spark, data_dir), feed(spark, data_dir)
    )


def reconcile_splits_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile announced splits with the feed's price jumps to find missing, misdated and incorrect notices."""
    return actions.reconcile_splits(feed(spark, data_dir), notices(spark, data_dir))


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing trading sessions and stale series, which shift windows because bars are aligned by position."""
    return quality.find_missed_sessions(feed(spark, data_dir))


def suspect_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with invalid prices, inconsistent price ranges or split-like jumps."""
    return quality.find_suspicious_bars(feed(spark, data_dir))


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revised and late-arriving bars and the delay until their final version, to guide job scheduling."""
    return quality.summarize_revisions(feed(spark, data_dir))


def duplicate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols with identical recent closes, which would dominate each other's recommendations."""
    return quality.find_duplicate_series(feed(spark, data_dir))
