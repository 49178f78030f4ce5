"""Deduplicate versioned records, keeping the latest version of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BAR_KEY = ["ticker", "trade_date"]
DOCUMENT_KEY = ["index_name", "doc_type", "doc_no"]


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` per key. Rows with the same key and version must be identical.

    Uses an aggregation rather than a window function, so hot keys are partially aggregated to one row per task
    before the shuffle and unused columns can be pruned.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name != version_col
    ]
    return df.groupBy(*keys).agg(
        F.max(version_col).alias(version_col),
        *[F.max_by(name, version_col).alias(name) for name in value_cols]
    )


def current_bars(feed: DataFrame) -> DataFrame:
    """Return the bar with the highest ``bar_id`` for each ticker and day, even if its prices are invalid."""
    return get_latest_records(feed, BAR_KEY, "bar_id")


def current_documents(writes: DataFrame) -> DataFrame:
    """Return the current state of the search index: the latest write for each document key."""
    return get_latest_records(writes, DOCUMENT_KEY, "write_id")
