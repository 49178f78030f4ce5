"""Maintain the search index as a table, and export or deliver its documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvecast.operators.documents import (
    build_bulk_entries,
    delete_action,
    plan_repairs,
    find_stale_documents,
    build_write_batches,
)
from curvecast.operators.versions import DOCUMENT_KEY, current_bars, current_documents
from curvecast.session import checkpoint
from curvecast.sinks.delivery import (
    RetryPolicy,
    Sender,
    Service,
    deliver_entries,
    send_batches,
)
from curvecast.sinks.tables import FileSet, KeyedTable, Table


def open_index(spark: SparkSession, path: str) -> KeyedTable:
    """Open the document table, keyed by index name, document type and document number."""
    return KeyedTable(spark, path, DOCUMENT_KEY)


def restore_index(writes: DataFrame, path: str, *extra_cols: str) -> KeyedTable:
    """Open the index at ``path``. If it does not exist, build it from the write log, including ``extra_cols``."""
    index = open_index(writes.sparkSession, path)
    if not index.exists():
        index.upsert(
            current_documents(writes).select(*DOCUMENT_KEY, *extra_cols, "doc")
        )
    return index


def upsert_documents(index: KeyedTable, documents: DataFrame) -> DataFrame:
    """Upsert documents into an existing index and return the full index with the ``action`` applied to each key."""
    existing_keys = index.read().select(
        *DOCUMENT_KEY, F.lit("replaced").alias("action")
    )
    upserted_keys = index.upsert(documents).select(*DOCUMENT_KEY)
    actions = upserted_keys.join(existing_keys, DOCUMENT_KEY, "left").fillna(
        "inserted", "action"
    )
    return index.read().join(actions, DOCUMENT_KEY, "left").fillna("kept", "action")


def repair_index(writes: DataFrame, feed: DataFrame, out: str) -> DataFrame:
    """Repair the index at ``<out>/index``, first building it from ``writes`` if it does not exist.

    Returns every document key with the applied ``action`` and its current ``doc``. Documents to be updated or deleted
    are backed up to ``<out>/former/<index version>`` before the index is updated atomically. An interrupted repair
    therefore leaves the index unchanged and is safe to rerun. An already repaired index is not rewritten.
    """
    index = restore_index(writes, f"{out}/index", "write_id")
    repair_plan = checkpoint(plan_repairs(index.read(), current_bars(feed)))
    changes = repair_plan.filter("action <> 'kept'")
    if not changes.isEmpty():
        Table(writes.sparkSession, f"{out}/former/{index.version}").replace(
            changes.drop("mended")
        )
        updates = changes.filter("action = 'updated'").selectExpr(
            *DOCUMENT_KEY, "write_id", "mended AS doc"
        )
        index.upsert(
            updates, delete=changes.filter("action <> 'updated'").select(*DOCUMENT_KEY)
        )
    return repair_plan.select(*DOCUMENT_KEY, "action").join(
        index.read().drop("write_id"), DOCUMENT_KEY, "left"
    )


def write_bulk_deletes(
    existing_docs: DataFrame, new_docs: DataFrame, out: str
) -> tuple[str, DataFrame]:
    """Overwrite ``<out>/files`` with bulk delete actions for existing documents that a new run does not replace.

    The stale documents are first backed up to ``<out>/retracted``, so the deletes can be reviewed and rolled back.
    Returns the output directory and the backup table. The index is not modified, and an interrupted run is safe to
    retry.
    """
    spark = existing_docs.sparkSession
    stale_docs = Table(spark, f"{out}/retracted").replace(
        find_stale_documents(existing_docs, new_docs)
    )
    return (
        FileSet(spark, f"{out}/files").replace(
            stale_docs.select(delete_action()).write.text
        ),
        stale_docs,
    )


def hand_over(batches: DataFrame, sender: Sender, out: str) -> DataFrame:
    """Send stored batches, resuming from ``<out>/receipts``, and record each one's status in ``<out>/deliveries``."""
    return Table(batches.sparkSession, f"{out}/deliveries").replace(
        send_batches(batches, sender, f"{out}/receipts")
    )


def _quarantine_and_build_entries(documents: DataFrame, out: str) -> DataFrame:
    """Write invalid documents to ``<out>/quarantine`` and return bulk entries for the valid ones."""
    entries = build_bulk_entries(checkpoint(documents.select(*DOCUMENT_KEY, "doc")))
    invalid_docs = entries.filter(F.col("reason").isNotNull()).select(
        *DOCUMENT_KEY, "doc", "reason"
    )
    Table(documents.sparkSession, f"{out}/quarantine").replace(invalid_docs)
    return entries.filter(F.col("reason").isNull())


def write_bulk_files(documents: DataFrame, out: str) -> str:
    """Overwrite ``<out>/files`` with the documents as newline-delimited JSON, and return the output directory.

    An action and its body are written as one record, so they are never split across files.
    """
    entries = _quarantine_and_build_entries(documents, out).select("entry")
    return FileSet(documents.sparkSession, f"{out}/files").replace(entries.write.text)


def replay_writes(writes: DataFrame, sender: Sender, out: str) -> DataFrame:
    """Replay a write log in batches, resuming from the receipts in ``<out>/receipts``; return all batches."""
    batches = checkpoint(build_write_batches(writes))
    send_batches(batches, sender, f"{out}/receipts", stop_on_failure=True)
    return batches.drop("payload")


def deliver_documents(
    documents: DataFrame,
    service: Service,
    out: str,
    retry_policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Send documents to a search service, and record each one's status in ``<out>/deliveries``."""
    deliveries = deliver_entries(
        _quarantine_and_build_entries(documents, out), service, retry_policy
    )
    return Table(documents.sparkSession, f"{out}/deliveries").replace(deliveries)
