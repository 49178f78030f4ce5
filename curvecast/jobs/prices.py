"""Price ingestion and export jobs for price files, the feed and stored tables."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curvecast.functions.text import PRICE_FILE_SUFFIX, format_csv_line
from curvecast.functions.values import finite_or_null
from curvecast.operators.actions import (
    adjusted_bars,
    build_adjustment_timeline,
    unusable_actions,
)
from curvecast.operators.indicators import compute_indicators, unpriced_bars
from curvecast.operators.price_files import (
    validate_lines,
    deduplicate_file_bars,
    rejects_by_job,
    get_quarantined_lines,
)
from curvecast.operators.series import numbered_bars
from curvecast.operators.versions import BAR_KEY, current_bars
from curvecast.session import checkpoint
from curvecast.settings import WINDOW, ForecastSettings, RecommendSettings
from curvecast.sinks.files import write_named_files
from curvecast.sinks.tables import FileSet, Table
from curvecast.sources.files import read_lines, read_ticker_files, read_ticker_list

PRICE_FILE_HEADER = "Date,Open,High,Low,Close,Volume"

_PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]


class IngestionResult(NamedTuple):
    """The output and quarantine tables written by a job run."""

    prices: DataFrame
    quarantine: DataFrame


def load_universe(spark: SparkSession, list_path: str, output_path: str) -> DataFrame:
    """Write a ticker list's distinct symbols to ``output_path`` and return all entries, including duplicates."""
    entries = read_ticker_list(spark, list_path)
    Table(spark, output_path).replace(entries.distinct())
    return entries


def write_rejects(
    listed_tickers: DataFrame,
    lines: DataFrame,
    output_path: str,
    forecast: ForecastSettings = ForecastSettings(),
    recommend: RecommendSettings = RecommendSettings(),
) -> DataFrame:
    """Write the listed tickers the forecast and recommendation jobs would skip, and why, without running either."""
    requirements = {"forecast": forecast.needs, "recommend": recommend.needs}
    return Table(lines.sparkSession, output_path).replace(
        rejects_by_job(lines, listed_tickers, requirements)
    )


def unpack_files(lines: DataFrame, output_path: str) -> str:
    """Extract an archive with one row per line into files at ``output_path`` and return their folder.

    Files missing line 0 are padded with an empty line so that their first bar is not read as the header.
    """
    valid_lines = lines.filter("file_name <> '' AND line_no >= 0")
    headerless_files = (
        valid_lines.groupBy("file_name")
        .agg(F.min("line_no").alias("first"))
        .filter("first > 0")
    )
    padded = valid_lines.unionByName(
        headerless_files.selectExpr("file_name", "0 AS line_no", "'' AS line_text")
    )
    return FileSet(lines.sparkSession, output_path).replace(
        lambda path: write_named_files(padded, path, "file_name")
    )


def ingest_folder(
    spark: SparkSession, folder: str, output_path: str
) -> IngestionResult:
    """Load a folder of price files into ``<output_path>/prices``.

    Invalid and duplicate lines go to ``<output_path>/quarantine``. Both tables are overwritten, so the load is
    idempotent.
    """
    lines = checkpoint(validate_lines(read_lines(spark, folder)))
    prices = Table(spark, f"{output_path}/prices").replace(deduplicate_file_bars(lines))
    return IngestionResult(
        prices,
        Table(spark, f"{output_path}/quarantine").replace(
            get_quarantined_lines(lines, prices)
        ),
    )


def adjust_prices(
    feed: DataFrame, action_notices: DataFrame, output_path: str
) -> IngestionResult:
    """Overwrite ``<output_path>/prices`` with the full history adjusted for splits and dividends.

    The forecast and recommendation jobs accept that table as their price input. Corporate actions that cannot be
    applied go to ``<output_path>/quarantine``. Every run starts from the unadjusted feed, so no action is applied
    twice.
    """
    spark = feed.sparkSession
    timeline = checkpoint(build_adjustment_timeline(feed, action_notices))
    prices = Table(spark, f"{output_path}/prices").replace(adjusted_bars(timeline))
    return IngestionResult(
        prices,
        Table(spark, f"{output_path}/quarantine").replace(unusable_actions(timeline)),
    )


def write_indicators(
    feed: DataFrame, output_path: str, window: int = WINDOW
) -> IngestionResult:
    """Overwrite ``<output_path>/indicators`` with the indicators for each bar.

    Bars without a valid close go to ``<output_path>/quarantine``.
    """
    spark = feed.sparkSession
    bars = checkpoint(current_bars(feed.select(*BAR_KEY, "bar_id", "close_price")))
    quarantine = Table(spark, f"{output_path}/quarantine").replace(unpriced_bars(bars))
    return IngestionResult(
        Table(spark, f"{output_path}/indicators").replace(
            compute_indicators(bars, window)
        ),
        quarantine,
    )


def _merge_feed_and_file_rows(rows: DataFrame) -> DataFrame:
    """Keep the prices with the highest ``bar_id`` per bar, falling back to file prices if there is no feed row."""

    def get_latest_price(name: str) -> Column:
        return (
            F.when(F.max("bar_id").isNull(), F.max(name))
            .otherwise(F.max_by(name, "bar_id"))
            .alias(name)
        )

    return rows.groupBy(*BAR_KEY).agg(
        get_latest_price("open_price"),
        get_latest_price("close_price"),
        F.max("bar_id").alias("bar_id"),
        F.bool_or("in_files").alias("in_files"),
    )


class PriceTable:
    """Daily open and close prices, initialized from price files and updated incrementally from the feed."""

    _COLUMNS = (*BAR_KEY, "open_price", "close_price")

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, _merge_feed_and_file_rows, keys=BAR_KEY)

    def exists(self) -> bool:
        return self._table.exists()

    def read(self) -> DataFrame:
        """Return all bars. ``origin`` is ``file`` for file bars, and ``replaced`` or ``inserted`` for feed upserts."""
        origin = (
            F.when(F.col("bar_id").isNull(), "file")
            .when(F.col("in_files"), "replaced")
            .otherwise("inserted")
        )
        return self._table.read().select(
            *self._COLUMNS, "bar_id", origin.alias("origin")
        )

    def start_from(self, bars: DataFrame) -> None:
        """Initialize the table with bars from the price files, unless it already exists."""
        if not self.exists():
            self._table.add(
                bars.selectExpr(
                    *self._COLUMNS, "bigint(NULL) AS bar_id", "true AS in_files"
                )
            )

    def merge(self, feed: DataFrame) -> None:
        """Upsert feed rows at a cost proportional to the batch size. Batches may be out of order or replayed."""
        self._table.add(
            current_bars(feed).selectExpr(*self._COLUMNS, "bar_id", "false AS in_files")
        )


def write_price_files(feed: DataFrame, output_path: str) -> str:
    """Export the feed's current bars as price files, overwriting ``output_path``, and return their folder."""
    line = format_csv_line("trade_date", *map(finite_or_null, _PRICE_COLUMNS), "volume")
    lines = numbered_bars(feed).withColumns({"line_no": F.col("r"), "line_text": line})
    return FileSet(feed.sparkSession, output_path).replace(
        lambda path: write_named_files(
            lines, path, "ticker", PRICE_FILE_SUFFIX, PRICE_FILE_HEADER
        )
    )


def read_price_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all columns of a :func:`write_price_files` export. Use :func:`ingest_folder` for unvalidated files."""
    price_schema = ", ".join(f"{name} double" for name in _PRICE_COLUMNS)
    return read_ticker_files(
        spark, folder, f"trade_date date, {price_schema}, volume bigint"
    )
