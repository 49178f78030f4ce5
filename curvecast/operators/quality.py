"""Data quality checks for price data issues that would silently distort curves and models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvecast.functions.arrays import hash_arrays
from curvecast.functions.text import file_name_to_ticker
from curvecast.functions.values import ColumnOrName, finite_or_null, is_positive
from curvecast.operators.price_files import parse_lines
from curvecast.operators.series import build_feed_series
from curvecast.operators.skew import SkewAwareLookup, with_lag
from curvecast.operators.versions import BAR_KEY, current_bars
from curvecast.session import checkpoint
from curvecast.settings import WINDOW, BarRequirements

LINES_PER_CHUNK = 8192

# A close outside these multiples of the previous close suggests an unadjusted split.
JUMP_UP, JUMP_DOWN = 1.5, 0.6

# Matches "date" case-insensitively, after an optional byte order mark.
_HEADER_FIELD = r"(?i)\A *\x{FEFF}?date *\z"


def _previous_non_null(
    value: ColumnOrName, partition_cols: list[str], order_col: str
) -> Column:
    """Return the last non-null value before the current row."""
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.last(value, ignorenulls=True).over(preceding_window)


def source_coverage_report(
    ticker_list: DataFrame, lines: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return per-source counts and a coverage status for every ticker in the ticker list, files or feed."""
    line_counts = lines.groupBy("file_name").agg(
        F.count_if(F.col("line_no") > 0).alias("n_file_lines")
    )
    file_coverage = line_counts.select(
        file_name_to_ticker("file_name").alias("ticker"), "n_file_lines"
    ).dropna()
    feed_coverage = (
        feed.select(*BAR_KEY)
        .distinct()
        .select("ticker", F.lit(1).alias("n_feed_dates"))
    )
    totals = (
        ticker_list.select("ticker", F.lit(1).alias("times_listed"))
        .unionByName(file_coverage, allowMissingColumns=True)
        .unionByName(feed_coverage, allowMissingColumns=True)
        .fillna(0)
        .groupBy("ticker")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("times_listed", "n_file_lines", "n_feed_dates")
            ]
        )
    )
    has_file = F.col("n_file_lines") > 0
    has_feed = F.col("n_feed_dates") > 0
    status = (
        F.when(F.col("times_listed") == 0, "unlisted")
        .when(has_file & has_feed, "covered")
        .when(has_file, "file_only")
        .when(has_feed, "feed_only")
        .otherwise("no_data")
    )
    return totals.withColumn("status", status)


def _audit_chunks(lines: DataFrame, lines_per_chunk: int) -> DataFrame:
    """Compute quality metrics per file chunk, along with its distinct dates and its first and last date."""
    line_no = F.col("line_no")
    is_data_line = (line_no > 0) & ~F.col("is_blank")
    dated_line_no = F.when(F.col("day").isNotNull(), line_no)
    return (
        parse_lines(lines)
        .withColumns(
            {
                "chunk": F.floor(line_no / lines_per_chunk),
                "day": F.when(line_no > 0, F.col("trade_date")),
                "is_header": (line_no == 0) & F.col("date_text").rlike(_HEADER_FIELD),
            }
        )
        .withColumn(
            "is_later",
            F.col("day") > _previous_non_null("day", ["file_name", "chunk"], "line_no"),
        )
        .groupBy("file_name", "chunk")
        .agg(
            F.bool_or("is_header").alias("has_header"),
            F.count_if(line_no > 0).alias("n_lines"),
            F.count_if((line_no > 0) & F.col("is_blank")).alias("n_blank"),
            F.count_if(is_data_line & F.col("day").isNull()).alias("n_bad_date"),
            F.count_if(is_data_line & ~F.col("is_priced")).alias("n_bad_price"),
            F.count_if("is_later").alias("n_later"),
            F.count("day").alias("n_dated"),
            F.collect_set("day").alias("days"),
            F.min_by("day", dated_line_no).alias("first_day"),
            F.max_by("day", dated_line_no).alias("last_day"),
        )
    )


def audit_files(lines: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """Check each file for a header and count its blank, malformed, duplicate-date and out-of-order lines.

    Checks run within chunks and then across chunk boundaries, so a very large file does not become a hot key.
    """
    chunks = checkpoint(_audit_chunks(lines, lines_per_chunk))
    count_cols = ["n_lines", "n_blank", "n_bad_date", "n_bad_price"]
    totals = (
        chunks.withColumn(
            "seam_is_later",
            F.col("first_day") > _previous_non_null("last_day", ["file_name"], "chunk"),
        )
        .groupBy("file_name")
        .agg(
            F.bool_or("has_header").alias("has_header"),
            *[F.sum(name).alias(name) for name in [*count_cols, "n_dated"]],
            (F.sum("n_later") + F.count_if("seam_is_later")).alias("n_out_of_order"),
        )
    )
    date_stats = (
        chunks.select("file_name", F.explode_outer("days").alias("day"))
        .groupBy("file_name")
        .agg(F.count_distinct("day").alias("n_days"), F.max("day").alias("newest_date"))
    )
    return totals.join(date_stats, "file_name").selectExpr(
        "file_name",
        "has_header",
        *count_cols,
        "n_dated - n_days AS n_repeated",
        "n_out_of_order",
        "newest_date",
    )


def find_source_mismatches(
    file_bars: DataFrame, feed: DataFrame, tolerance: float = 0.00005
) -> DataFrame:
    """Reconcile the files with the feed, returning mismatches within each ticker's overlapping date range."""

    def select_prices(bars: DataFrame, source: str) -> DataFrame:
        prices = F.struct(
            finite_or_null("open_price").alias("open"),
            finite_or_null("close_price").alias("close"),
        )
        return bars.select(*BAR_KEY, prices.alias(source))

    def is_in_date_range(source: str) -> Column:
        source_date = F.when(F.col(source).isNotNull(), F.col("trade_date"))
        by_ticker = Window.partitionBy("ticker")
        return F.col("trade_date").between(
            F.min(source_date).over(by_ticker), F.max(source_date).over(by_ticker)
        )

    def is_within_tolerance(field: str) -> Column:
        return F.coalesce(
            F.abs(F.col("feed")[field] - F.col("file")[field]) <= tolerance,
            F.lit(False),
        )

    finding = (
        F.when(F.col("feed").isNull(), "only_file")
        .when(F.col("file").isNull(), "only_feed")
        .when(~(is_within_tolerance("open") & is_within_tolerance("close")), "differs")
    )
    return (
        select_prices(file_bars, "file")
        .join(select_prices(current_bars(feed), "feed"), BAR_KEY, "full")
        .withColumns(
            {
                "finding": finding,
                "in_overlap": is_in_date_range("file") & is_in_date_range("feed"),
            }
        )
        .filter(F.col("in_overlap") & F.col("finding").isNotNull())
        .selectExpr(
            *BAR_KEY, "finding", "file.close AS file_close", "feed.close AS feed_close"
        )
    )


def find_missed_sessions(feed: DataFrame, window_bars: int = WINDOW + 1) -> DataFrame:
    """Return one row per run of consecutive trading sessions that a ticker missed after its first trade date.

    A session is a date on which most tickers traded. ``is_stale`` flags a series that never resumed, and
    ``in_window`` flags a gap that shifts its window of latest bars. Array sizes are bounded at one element
    per calendar day.
    """
    tickers = checkpoint(
        feed.groupBy("ticker").agg(
            F.sort_array(F.collect_set("trade_date"), False).alias("days")
        )
    )
    calendar = checkpoint(
        tickers.select(F.explode("days").alias("day"))
        .groupBy("day")
        .count()
        .filter(2 * F.col("count") > tickers.agg(F.count("*")).scalar())
        .agg(F.sort_array(F.collect_list("day")).alias("sessions"))
    )
    missed_sessions = (
        tickers.select(
            "ticker",
            F.array_except(calendar.scalar(), "days").alias("missed"),
            F.element_at("days", -1).alias("first_day"),
            F.get("days", window_bars - 1).alias("window_start"),
            F.get("days", 0).alias("last_day"),
        )
        .select("*", F.posexplode_outer("missed").alias("miss_no", "day"))
        .filter(F.col("day") > F.col("first_day"))
        .join(
            F.broadcast(
                calendar.select(F.posexplode("sessions").alias("session_no", "day"))
            ),
            "day",
        )
    )
    # Gaps and islands: the difference between the two indexes is constant across consecutive missed sessions.
    gap_id = F.col("session_no") - F.col("miss_no")
    return (
        missed_sessions.groupBy("ticker", gap_id.alias("run"))
        .agg(
            F.min("day").alias("gap_start"),
            F.max("day").alias("gap_end"),
            F.count("*").cast("int").alias("n_sessions"),
            (F.max("last_day") <= F.max("day")).alias("is_stale"),
            F.coalesce(F.max("window_start") <= F.max("day"), F.lit(True)).alias(
                "in_window"
            ),
        )
        .drop("run")
    )


def find_suspicious_bars(feed: DataFrame) -> DataFrame:
    """Return one row per current bar and failed check: ``bad_price``, ``bad_range`` or ``jump``."""
    close = F.col("close_price")
    prev_close = F.col("previous_close")
    is_priced = F.col("is_priced")
    high_too_low = finite_or_null("high_price") < F.greatest("open_price", close)
    low_too_high = finite_or_null("low_price") > F.least("open_price", close)
    findings = F.array(
        F.when(~is_priced, "bad_price"),
        F.when(is_priced & F.col("is_out_of_range"), "bad_range"),
        F.when(
            is_priced
            & ((close > JUMP_UP * prev_close) | (close < JUMP_DOWN * prev_close)),
            "jump",
        ),
    )
    return (
        current_bars(feed)
        .withColumn("is_priced", is_positive("open_price") & is_positive(close))
        .withColumn("is_out_of_range", high_too_low | low_too_high)
        .withColumn(
            "previous_close",
            _previous_non_null(F.when(is_priced, close), ["ticker"], "trade_date"),
        )
        .select(
            *BAR_KEY, F.explode(findings).alias("finding"), "bar_id", "previous_close"
        )
        .filter(F.col("finding").isNotNull())
    )


def summarize_revisions(feed: DataFrame) -> DataFrame:
    """Summarize revised and late-arriving bars: how often the close changed and when the last version arrived.

    An aggregation identifies these few bars first, so only their versions need to be sorted.
    """
    versions = feed.select(
        *BAR_KEY, "bar_id", finite_or_null("close_price").alias("close"), "received_at"
    )
    first_received = F.min_by("received_at", "bar_id")
    last_received = F.max_by("received_at", "bar_id")
    flagged_bars = checkpoint(
        versions.groupBy(*BAR_KEY)
        .agg(
            (F.min("bar_id") < F.max("bar_id")).alias("is_revised"),
            F.min_by("close", "bar_id").alias("first_close"),
            F.max_by("close", "bar_id").alias("last_close"),
            (last_received - first_received).cast("bigint").alias("settle_seconds"),
            F.datediff(F.to_date(last_received), "trade_date").alias("days_late"),
        )
        .filter("is_revised OR days_late > 0")
    )
    revised_lookup = SkewAwareLookup(
        flagged_bars.filter("is_revised").select(*BAR_KEY), *BAR_KEY
    )
    revised_versions = revised_lookup.attach_to(
        versions.drop("received_at"), "bar_id", "inner"
    ).distinct()
    close_changed = F.col("previous").isNotNull() & ~F.col("close").eqNullSafe(
        F.col("previous.close")
    )
    counts = (
        with_lag(revised_versions, BAR_KEY, ["bar_id"], ["close"])
        .groupBy(*BAR_KEY)
        .agg(
            F.count("*").alias("n_versions"),
            F.count_if(close_changed).alias("n_close_changes"),
        )
    )
    return counts.join(flagged_bars.drop("is_revised"), BAR_KEY, "right").fillna(
        {"n_versions": 1, "n_close_changes": 0}
    )


def find_duplicate_series(feed: DataFrame, num_bars: int = WINDOW + 1) -> DataFrame:
    """Find tickers with identical latest closes, grouping by hash to avoid pairwise comparisons."""
    is_flat = F.array_min("closes") == F.array_max("closes")
    series = build_feed_series(feed, BarRequirements(last=num_bars, opens=False))
    hashes = checkpoint(
        series.select(
            "ticker", hash_arrays("closes").alias("shape"), is_flat.alias("is_flat")
        )
    )
    groups = hashes.groupBy("shape").agg(
        F.min("ticker").alias("group_ticker"), F.count("*").alias("group_size")
    )
    duplicates = SkewAwareLookup(
        checkpoint(groups.filter("group_size > 1")), "shape"
    ).attach_to(hashes, "ticker", "inner")
    return duplicates.select("ticker", "group_ticker", "group_size", "is_flat")
