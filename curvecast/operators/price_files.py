"""Parse and validate the ticker list and price files, both given as one row per text line.

A price file is named ``<ticker>.csv``. Line 0 is the header and line 1 is the most recent day. Lines are split on
every comma; quoting is not supported.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvecast.functions.text import (
    PRICE_FILE_SUFFIX,
    parse_date,
    parse_decimal,
    file_name_to_ticker,
)
from curvecast.functions.values import pushdown_barrier, is_finite
from curvecast.operators.series import fault, fault_struct, screen_series
from curvecast.operators.skew import SkewAwareLookup
from curvecast.operators.versions import BAR_KEY
from curvecast.settings import BarRequirements

# Indices of the fields read from a "date,open,high,low,close[,...]" line.
DATE_FIELD, OPEN_FIELD, CLOSE_FIELD = 0, 1, 4


def parse_ticker_list(ticker_lines: DataFrame) -> DataFrame:
    """Extract each line's text before the first comma, verbatim, as ``ticker``, dropping empty values."""
    return ticker_lines.select(
        F.substring_index("line_text", ",", 1).alias("ticker")
    ).filter("ticker <> ''")


def listed_tickers(ticker_lines: DataFrame) -> DataFrame:
    """Return the distinct tickers to process."""
    return parse_ticker_list(ticker_lines).distinct()


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``ticker``, ``date_text``, the typed date and prices, ``is_blank`` and ``is_priced``.

    Unparseable values become null, so a malformed line cannot fail the job.
    """
    return (
        lines.withColumn("_fields", F.split("line_text", ",", CLOSE_FIELD + 2))
        .select(
            *lines.columns,
            file_name_to_ticker("file_name").alias("ticker"),
            F.get("_fields", DATE_FIELD).alias("date_text"),
            parse_date(F.get("_fields", DATE_FIELD)).alias("trade_date"),
            parse_decimal(F.get("_fields", OPEN_FIELD)).alias("open_price"),
            parse_decimal(F.get("_fields", CLOSE_FIELD)).alias("close_price"),
            (F.trim("line_text") == "").alias("is_blank"),
        )
        .withColumn("is_priced", is_finite("open_price") & is_finite("close_price"))
    )


def _filter_price_files(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("file_name").endswith(PRICE_FILE_SUFFIX))


def bars_by_position(lines: DataFrame, max_bars: int) -> DataFrame:
    """Convert price-file lines to bars numbered by line, including blank lines. Dates remain strings.

    Lines beyond ``max_bars`` only indicate that the file has data, so they are not parsed.
    """
    line_no = F.col("line_no")
    data_lines = _filter_price_files(lines).filter(line_no > 0)
    parsed = parse_lines(
        data_lines.withColumn(
            "line_text", F.when(line_no <= max_bars, F.col("line_text"))
        )
    )
    return parsed.selectExpr(
        "ticker", "line_no AS r", "date_text AS trade_date", "open_price", "close_price"
    )


def screen_files(
    lines: DataFrame, requirements: BarRequirements, tickers: DataFrame | None = None
) -> DataFrame:
    """Apply :func:`~curvecast.operators.series.screen_series` to price files."""
    return screen_series(
        bars_by_position(lines, requirements.last), requirements, tickers
    )


def rejects_by_job(
    lines: DataFrame,
    tickers: DataFrame,
    requirements_by_job: Mapping[str, BarRequirements],
) -> DataFrame:
    """Return one row per listed ticker and job that rejects it, using a single pass over the files."""
    bars = bars_by_position(
        lines, max(requirements.last for requirements in requirements_by_job.values())
    )

    def build_fault_map(faults: Iterable[Column]) -> Column:
        return F.map_from_arrays(F.lit(list(requirements_by_job)), F.array(*faults))

    ticker_faults = bars.groupBy("ticker").agg(
        build_fault_map(map(fault, requirements_by_job.values())).alias("faults")
    )
    no_data_faults = build_fault_map(
        [fault_struct("no_data")] * len(requirements_by_job)
    )
    return (
        tickers.join(ticker_faults, "ticker", "left")
        .select(
            "ticker",
            F.explode(F.coalesce("faults", no_data_faults)).alias("job", "fault"),
        )
        .filter(F.col("fault").isNotNull())
        .select("ticker", "job", "fault.*")
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse price-file lines and add a ``verdict`` column: ignored, bad_date, bad_price or good."""
    verdict = (
        F.when((F.col("line_no") <= 0) | F.col("is_blank"), "ignored")
        .when(F.col("trade_date").isNull(), "bad_date")
        .when(~F.col("is_priced"), "bad_price")
        .otherwise("good")
    )
    return parse_lines(_filter_price_files(lines)).select(
        *lines.columns,
        "ticker",
        pushdown_barrier(
            "trade_date", "open_price", "close_price", verdict.alias("verdict")
        ),
    )


def get_valid_lines(validated_lines: DataFrame) -> DataFrame:
    """Return typed bars for the lines that passed :func:`validate_lines`, including duplicate dates."""
    return validated_lines.filter("verdict = 'good'").select(
        *BAR_KEY, "line_no", "open_price", "close_price"
    )


def get_invalid_lines(validated_lines: DataFrame) -> DataFrame:
    """Return invalid lines as quarantine rows: ``file_name``, ``line_no``, ``line_text`` and ``reason``."""
    return validated_lines.filter("verdict NOT IN ('good', 'ignored')").select(
        "file_name", "line_no", "line_text", F.col("verdict").alias("reason")
    )


def deduplicate_file_bars(validated_lines: DataFrame) -> DataFrame:
    """Keep the first valid line per ticker and date, in file order. ``n_lines`` counts the valid lines for that key."""
    return (
        get_valid_lines(validated_lines)
        .groupBy(*BAR_KEY)
        .agg(
            F.min("line_no").alias("line_no"),
            F.min_by("open_price", "line_no").alias("open_price"),
            F.min_by("close_price", "line_no").alias("close_price"),
            F.count("*").alias("n_lines"),
        )
    )


def get_quarantined_lines(validated_lines: DataFrame, bars: DataFrame) -> DataFrame:
    """Return quarantine rows for all lines that were neither ignored nor loaded into ``bars``."""
    duplicate_lookup = SkewAwareLookup(
        bars.filter("n_lines > 1").select(
            *BAR_KEY, F.col("line_no").alias("loaded_line")
        ),
        *BAR_KEY,
    )
    skipped_lines = duplicate_lookup.attach_to(validated_lines, "line_no").filter(
        "verdict <> 'good' OR line_no <> loaded_line"
    )
    return get_invalid_lines(skipped_lines.replace("good", "repeated_date", "verdict"))
