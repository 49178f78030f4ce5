"""Plans for publishing, exporting and auditing search documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvecast.jobs import index as jobs
from curvecast.operators import documents
from curvecast.operators.examples import build_feed_examples
from curvecast.operators.linear import linear_forecast
from curvecast.operators.models import best_forecast, with_models
from curvecast.operators.versions import DOCUMENT_KEY, current_bars
from curvecast.plans.inputs import feed, read_published_documents
from curvecast.session import new_scratch_path
from curvecast.sinks.delivery import make_folder_sender
from curvecast.sources.files import read_bulk_files
from curvecast.sources.tables import table


def forecast_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed ticker's best-model forecast as bulk actions for a search client."""
    forecast_df = best_forecast(with_models(build_feed_examples(feed(spark, data_dir))))
    return documents.to_bulk_actions(documents.to_documents(forecast_df))


def _build_linear_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    forecast_df = linear_forecast(build_feed_examples(feed(spark, data_dir)))
    return documents.to_documents(
        forecast_df.withColumn("regressionmodel", F.lit("lrm"))
    )


def upsert_forecast_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new linear forecasts into the index and report which documents were inserted, replaced or retained."""
    index = jobs.restore_index(
        table(spark, data_dir, "index_writes"), new_scratch_path(spark, "index")
    )
    return jobs.upsert_documents(
        index, _build_linear_documents(spark, data_dir)
    ).select(*DOCUMENT_KEY, "doc.*", "action")


def retract_stale_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bulk deletes for published documents that the new linear forecasts do not overwrite."""
    new_docs_df = _build_linear_documents(spark, data_dir)
    output_dir = new_scratch_path(spark, "retractions")
    _, stale_df = jobs.write_bulk_deletes(
        read_published_documents(spark, data_dir), new_docs_df, output_dir
    )
    return stale_df.select(*DOCUMENT_KEY, "reason", "doc.*")


def export_bulk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current documents as bulk JSON files for a typeless index, and read the files back."""
    return read_bulk_files(
        spark,
        jobs.write_bulk_files(
            read_published_documents(spark, data_dir), new_scratch_path(spark, "bulk")
        ),
    )


def bulk_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all writes in order to an outbox directory, in per-ticker batches of up to 180."""
    output_dir = new_scratch_path(spark, "replay")
    return jobs.replay_writes(
        table(spark, data_dir, "index_writes"),
        make_folder_sender(spark, f"{output_dir}/outbox"),
        output_dir,
    )


def index_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit documents against the bars for incorrect actual prices, invalid predictions and broken runs."""
    return documents.audit_documents(
        read_published_documents(spark, data_dir), current_bars(feed(spark, data_dir))
    )


def repair_forecast_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct actual prices and dates in the index, and delete invalid documents and duplicate days."""
    writes_df = table(spark, data_dir, "index_writes")
    output_dir = new_scratch_path(spark, "repair")
    return jobs.repair_index(writes_df, feed(spark, data_dir), output_dir).select(
        *DOCUMENT_KEY, "action", "doc.*"
    )


def published_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the published forecasts against actual mid prices by model and month, with subtotals."""
    published_df = read_published_documents(spark, data_dir).filter(
        F.col("index_name") == documents.FORECAST_INDEX
    )
    return documents.accuracy_by_model(
        published_df, current_bars(feed(spark, data_dir))
    )


def model_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often a ticker's best model changes between consecutive published runs."""
    return documents.count_model_transitions(table(spark, data_dir, "index_writes"))
