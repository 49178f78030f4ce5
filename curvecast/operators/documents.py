"""Convert forecasts to search documents, build bulk requests, and audit published documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvecast.functions.arrays import collect_sorted
from curvecast.functions.text import (
    ticker_to_file_name,
    parse_date,
    file_name_to_ticker,
)
from curvecast.functions.values import finite_or_null, is_finite, is_positive, mid_price
from curvecast.operators.skew import SkewAwareLookup, with_row_number, with_lag
from curvecast.operators.versions import DOCUMENT_KEY
from curvecast.session import checkpoint
from curvecast.settings import BULK_SIZE

FORECAST_INDEX = "forecasts"
RECOMMENDATION_INDEX = "predictvalue"
RECOMMENDATION_FIELDS = (
    "target string, rank int, ticker string, ssd double, price_gap double"
)
PRICE_TOLERANCE = 0.00001
TICKER_KEY = ["index_name", "doc_type"]


def to_documents(forecast: DataFrame, index_name: str = FORECAST_INDEX) -> DataFrame:
    """Convert forecast rows to documents with ``index_name``, ``doc_type``, ``doc_no`` and ``doc`` columns.

    ``doc_no`` is a position, not a date, so each run overwrites the previous run's documents.
    """
    doc = F.struct(
        F.col("trade_date").cast("string").alias("date"),
        "trueprice",
        "predictprice",
        "regressionmodel",
    )
    return forecast.select(
        F.lit(index_name).alias("index_name"),
        ticker_to_file_name("ticker").alias("doc_type"),
        "doc_no",
        doc.alias("doc"),
    )


def to_bulk_actions(documents: DataFrame) -> DataFrame:
    """Rename document columns to the field names that search clients expect for bulk indexing."""
    return documents.selectExpr(
        "index_name AS _index", "doc_type AS _type", "doc_no AS _id", "doc AS _source"
    )


def _format_bulk_entry(action_fields: Sequence[Column], body: Column) -> Column:
    """Format an NDJSON bulk entry: an index action line followed by the document body."""
    action_line = F.to_json(
        F.struct(
            F.struct(F.col("index_name").alias("_index"), *action_fields).alias("index")
        )
    )
    return F.concat_ws(
        "\n", action_line, F.to_json(body, {"ignoreNullFields": "false"})
    )


def _forecast_bulk_entry(action_fields: Sequence[Column], *extra_fields: str) -> Column:
    """Build a forecast document's bulk entry. Non-finite prices become null because JSON has no NaN or infinity."""
    body = F.struct(
        *extra_fields,
        F.col("doc.date").alias("date"),
        finite_or_null("doc.trueprice").alias("trueprice"),
        finite_or_null("doc.predictprice").alias("predictprice"),
        F.col("doc.regressionmodel").alias("regressionmodel"),
    )
    return _format_bulk_entry(action_fields, body)


def build_recommendation_entries(
    recommendations: DataFrame, index_name: str = RECOMMENDATION_INDEX
) -> DataFrame:
    """Build a bulk ``entry`` per recommendation, keyed by target and ``rank``, with the target as ``doc_type``."""
    body = F.struct(
        "target",
        "rank",
        "ticker",
        *[finite_or_null(name).alias(name) for name in ("ssd", "price_gap")],
    )
    entry = _format_bulk_entry([F.concat_ws(":", "target", "rank").alias("_id")], body)
    with_index_name = recommendations.withColumn("index_name", F.lit(index_name))
    return with_index_name.select(
        "index_name", F.col("target").alias("doc_type"), "rank", entry.alias("entry")
    )


def build_bulk_entries(documents: DataFrame) -> DataFrame:
    """Add ``doc_key`` and ``entry`` for an index without per-ticker types, and a rejection ``reason`` if invalid.

    The ticker is included in the id and the body; otherwise different tickers' documents would overwrite each other.
    """
    reason = F.when(F.col("doc").isNull(), "no_document").when(
        F.col("ticker").isNull(), "bad_type"
    )
    return (
        documents.withColumn("ticker", file_name_to_ticker("doc_type"))
        .withColumns(
            {"doc_key": F.concat_ws(":", "ticker", "doc_no"), "reason": reason}
        )
        .withColumn(
            "entry", _forecast_bulk_entry([F.col("doc_key").alias("_id")], "ticker")
        )
    )


def batch_entries(
    entries: DataFrame, position_col: str, *agg_exprs: Column, size: int = BULK_SIZE
) -> DataFrame:
    """Batch each ticker's bulk entries by the 1-based ``position_col``, producing one ``payload`` per ``batch_no``."""
    batch_no = F.floor((F.col(position_col) - 1) / size).cast("int")
    payload = F.array_join(
        collect_sorted(F.concat("entry", F.lit("\n")), position_col), ""
    )
    return entries.groupBy(*TICKER_KEY, batch_no.alias("batch_no")).agg(
        *agg_exprs, payload.alias("payload")
    )


def build_bulk_requests(
    documents: DataFrame, position_col: str, *agg_exprs: Column, size: int = BULK_SIZE
) -> DataFrame:
    """Build bulk requests with :func:`batch_entries`, keying each forecast document by index, type and number."""
    entry = _forecast_bulk_entry(
        [F.col("doc_type").alias("_type"), F.col("doc_no").alias("_id")]
    )
    return batch_entries(
        documents.withColumn("entry", entry), position_col, *agg_exprs, size=size
    )


def build_write_batches(writes: DataFrame, size: int = BULK_SIZE) -> DataFrame:
    """Batch all distinct writes, including superseded ones, into bulk requests that preserve per-ticker order."""
    return build_bulk_requests(
        with_row_number(
            writes.drop("written_at").distinct(), TICKER_KEY, ["write_id"], "position"
        ),
        "position",
        F.count("*").cast("int").alias("n_writes"),
        F.size(F.collect_set("doc_no")).alias("n_docs"),
        F.min("write_id").alias("first_write_id"),
        F.max("write_id").alias("last_write_id"),
        size=size,
    )


def find_stale_documents(existing_docs: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Return the ``existing_docs`` that publishing the full run ``new_docs`` would not overwrite, with a ``reason``.

    The reason is ``no_forecast`` if the run has no documents for the ticker, and ``outside_forecast`` otherwise.
    Indexes that the run does not write to are ignored, so a run on an empty feed marks nothing as stale.
    """
    new_keys = checkpoint(new_docs.select(*DOCUMENT_KEY))
    tickers = checkpoint(
        new_keys.select(
            *TICKER_KEY, F.lit("outside_forecast").alias("reason")
        ).distinct()
    )
    index_lookup = SkewAwareLookup(
        tickers.select("index_name").distinct(), "index_name"
    )
    stale_docs = index_lookup.attach_to(
        existing_docs.join(new_keys, DOCUMENT_KEY, "left_anti"), "doc_type", "inner"
    )
    with_reason = (
        SkewAwareLookup(tickers, *TICKER_KEY)
        .attach_to(stale_docs, "doc_no")
        .fillna("no_forecast", "reason")
    )
    return with_reason.select(*DOCUMENT_KEY, "reason", "doc")


def delete_action() -> Column:
    """Build the bulk delete action line for a row's index name, type and document number."""
    key = F.expr("struct(index_name AS _index, doc_type AS _type, doc_no AS _id)")
    return F.to_json(F.struct(key.alias("delete")))


def with_actual_price(documents: DataFrame, bars: DataFrame) -> DataFrame:
    """Left-join documents to current bars on ticker and date, adding ``ticker``, ``trade_date`` and ``mid``.

    ``trade_date`` and ``mid`` are null unless the document's date is in ``yyyy-MM-dd`` format and the matching
    bar has finite prices.
    """
    mid_prices = bars.filter(is_finite("open_price") & is_finite("close_price")).select(
        "ticker",
        F.col("trade_date").cast("string").alias("date"),
        "trade_date",
        mid_price("open_price", "close_price").alias("mid"),
    )
    keyed_docs = documents.withColumns(
        {"ticker": file_name_to_ticker("doc_type"), "date": F.col("doc.date")}
    )
    return keyed_docs.join(mid_prices, ["ticker", "date"], "left").drop("date")


def audit_documents(
    documents: DataFrame, bars: DataFrame, tolerance: float = PRICE_TOLERANCE
) -> DataFrame:
    """Count, per ticker, documents with no matching bar, an incorrect true price or no finite prediction.

    Multiple models or write dates among a ticker's documents indicate an interrupted run.
    """
    price_matches = F.coalesce(
        F.abs(F.col("doc.trueprice") - F.col("mid")) <= tolerance, F.lit(False)
    )
    return (
        with_actual_price(documents, bars)
        .groupBy(*TICKER_KEY)
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(F.col("mid").isNull()).alias("n_unmatched"),
            F.count_if(F.col("mid").isNotNull() & ~price_matches).alias(
                "n_wrong_truth"
            ),
            F.count_if(~is_finite("doc.predictprice")).alias("n_bad_prediction"),
            F.count_distinct("doc.regressionmodel").alias("n_models"),
            F.count_distinct(F.to_date("written_at")).alias("n_write_days"),
        )
    )


def _parse_date(text: Column) -> Column:
    """Parse a date formatted exactly as ``yyyy-MM-dd`` or ``MM/dd/yyyy``; return null otherwise."""
    return F.when(
        ~text.contains(" "),
        parse_date(F.regexp_replace(text, r"\A(\d\d)/(\d\d)/(\d{4})\z", "$3-$1-$2")),
    )


def plan_repairs(
    documents: DataFrame, bars: DataFrame, tolerance: float = PRICE_TOLERANCE
) -> DataFrame:
    """Assign each stored document a repair ``action``, with the result in ``mended`` (null if it is dropped).

    A document is ``unusable`` if it lacks a valid date or a finite prediction, and ``repeated`` if a later usable
    write has the same date. The rest are ``updated`` if their date is not in ISO format or their true price differs
    from the bar's mid price by more than ``tolerance``, and ``kept`` otherwise.
    """
    day = F.when(is_finite("doc.predictprice"), _parse_date(F.col("doc.date")))
    dated_docs = documents.withColumn("day", day)
    day_key = [*TICKER_KEY, "day"]
    mid = finite_or_null(mid_price("open_price", "close_price"))
    mids = bars.select(
        ticker_to_file_name("ticker").alias("doc_type"),
        F.col("trade_date").alias("day"),
        mid.alias("mid"),
    )
    latest_writes = (
        dated_docs.dropna(subset="day")
        .groupBy(*day_key)
        .agg(F.max("write_id").alias("last_write"))
    )
    joined = SkewAwareLookup(
        checkpoint(latest_writes.join(mids, ["doc_type", "day"], "left")), *day_key
    ).attach_to(dated_docs, "doc_no")

    keep_price = F.col("mid").isNull() | (
        F.abs(F.col("doc.trueprice") - F.col("mid")) <= tolerance
    )
    trueprice = F.when(keep_price, F.col("doc.trueprice")).otherwise(F.col("mid"))
    repaired_doc = (
        F.col("doc")
        .withField("date", F.col("day").cast("string"))
        .withField("trueprice", trueprice)
    )
    action = (
        F.when(F.col("day").isNull(), "unusable")
        .when(F.col("write_id") < F.col("last_write"), "repeated")
        .when(repaired_doc != F.col("doc"), "updated")
        .otherwise("kept")
    )
    retained_doc = F.when(F.col("action").isin("updated", "kept"), repaired_doc).alias(
        "mended"
    )
    return joined.withColumn("action", action).select(
        *DOCUMENT_KEY, "write_id", "doc", "action", retained_doc
    )


def _prediction_error() -> Column:
    return finite_or_null("doc.predictprice") - F.col("mid")


def accuracy_by_model(documents: DataFrame, bars: DataFrame) -> DataFrame:
    """Roll up RMSE, MAPE and bias against actual mid prices by model and month, by model, and overall."""
    scored = with_actual_price(documents, bars).filter(
        _prediction_error().isNotNull() & is_positive("mid")
    )
    errors = scored.select(
        F.coalesce("doc.regressionmodel", F.lit("unknown")).alias("model"),
        F.date_format("trade_date", "yyyy-MM").alias("month"),
        _prediction_error().alias("error"),
        F.try_divide(_prediction_error(), "mid").alias("relative"),
    )
    level = (
        F.when(F.grouping("model") == 1, "total")
        .when(F.grouping("month") == 1, "model")
        .otherwise("month")
    )
    metrics = errors.rollup("model", "month").agg(
        level.alias("level"),
        F.count("*").alias("n_docs"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.avg(F.abs("relative")).alias("mape"),
        F.avg("relative").alias("bias"),
    )
    labelled = metrics.filter("n_docs > 0").fillna("all", ["model", "month"])
    return labelled.select("level", "model", "month", "n_docs", "rmse", "mape", "bias")


def errors_by_ticker(documents: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute errors against actual mid prices per index and ticker; ``n_docs`` is 0 if no document can be scored."""
    scored = (
        with_actual_price(documents, bars)
        .filter(F.col("ticker").isNotNull())
        .withColumn("error", _prediction_error())
    )
    return scored.groupBy("index_name", "ticker").agg(
        F.count("error").alias("n_docs"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.max(F.abs("error")).alias("max_error"),
        F.max(F.when(F.col("error").isNotNull(), F.col("trade_date"))).alias(
            "last_date"
        ),
    )


def count_model_transitions(writes: DataFrame) -> DataFrame:
    """Count transitions between the models selected in a ticker's consecutive runs. A run starts at document 1."""
    runs = writes.filter("doc_no = 1").select(
        *TICKER_KEY, "write_id", F.col("doc.regressionmodel").alias("model")
    )
    counts = (
        with_lag(runs.dropna().distinct(), TICKER_KEY, ["write_id"], ["model"])
        .filter(F.col("previous").isNotNull())
        .groupBy(
            "index_name",
            F.col("previous.model").alias("from_model"),
            F.col("model").alias("to_model"),
        )
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_distinct("doc_type").alias("n_tickers"),
        )
    )
    from_model_window = Window.partitionBy("index_name", "from_model")
    return counts.withColumn(
        "share", F.col("n_pairs") / F.sum("n_pairs").over(from_model_window)
    )
