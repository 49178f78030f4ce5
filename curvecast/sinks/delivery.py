"""Delivery of bulk requests from the executors to a sender callback or a search service."""

import json
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvecast.filesystem import HadoopPath, TaskFolder
from curvecast.settings import BULK_SIZE
from curvecast.sinks.files import safe_file_name

# A status code and optional error message for each document in a bulk payload.
Reply = list[tuple[int, str | None]]

# Called with the index name, document type, batch number and bulk payload. Returns None if all documents were
# accepted, or a Reply otherwise. Raises if delivery fails.
Sender = Callable[[str, str, int, str], Reply | None]

# Called with a bulk payload.
Service = Callable[[str], Reply]

BATCH_KEY = ["index_name", "doc_type", "batch_no"]

_RECEIPT_SCHEMA = "index_name string, doc_type string, batch_no int, digest string, run_no int, error string"
_RECEIPTS_PER_FILE = 200

# Timeouts, rate limits and unavailable nodes. All other failures are permanent.
_RETRYABLE_STATUS_CODES = frozenset({408, 429, 502, 503, 504})


def make_folder_sender(spark: SparkSession, output_dir: str) -> Sender:
    """Create a sender that writes each batch to a separate bulk file."""
    task_folder = HadoopPath(spark, output_dir).for_tasks()

    def send(index_name: str, doc_type: str, batch_no: int, payload: str) -> None:
        with task_folder.create(
            f"{safe_file_name(index_name)}+{safe_file_name(doc_type)}+{batch_no}.json"
        ) as file:
            file.write(payload.encode())

    return send


def _write_receipts(task_folder: TaskFolder, receipts: list[dict]) -> None:
    if receipts:
        with task_folder.create(f"{uuid.uuid4().hex}.json") as file:
            file.write(
                "".join(json.dumps(receipt) + "\n" for receipt in receipts).encode()
            )


def _validate_reply(reply: object, num_documents: int) -> Reply:
    """Return the reply's items, raising ``ValueError`` unless there is exactly one valid item per document."""
    match reply:
        case [*items] if len(items) == num_documents and all(
            map(_is_valid_reply_item, items)
        ):
            return items
    raise ValueError(f"malformed reply: {reply!r:.200}")


def _is_valid_reply_item(answer: object) -> bool:
    match answer:
        case [int(code), str() | None]:
            return 0 <= code < 1000
    return False


def _send_batch(sender: Sender, batch: dict, payload: str) -> None:
    reply = sender(*(batch[key_col] for key_col in BATCH_KEY), payload)
    for code, error in (
        [] if reply is None else _validate_reply(reply, payload.count("\n") // 2)
    ):
        if not 200 <= code < 300:
            raise ValueError(f"a document was refused with {code}: {error}")


def _read_latest_receipts(spark: SparkSession, receipts_dir: str) -> DataFrame:
    """Return each batch's receipt from the latest run that sent it, preferring success over failure within a run."""
    receipts_df = spark.read.schema(_RECEIPT_SCHEMA).json(receipts_dir)
    receipt_struct = F.struct(
        "run_no", F.col("error").isNull().alias("is_delivered"), "digest", "error"
    )
    return (
        receipts_df.groupBy(*BATCH_KEY)
        .agg(F.max(receipt_struct).alias("last"))
        .select(*BATCH_KEY, "last.*")
    )


def send_batches(
    batches_df: DataFrame,
    sender: Sender,
    receipts_dir: str,
    stop_on_failure: bool = False,
) -> DataFrame:
    """Send each ticker's stored batches to ``sender`` in order, skipping those already recorded as delivered.

    Returns each batch's ``status`` (``delivered`` or ``failed``) and ``error``. A sender exception, a malformed
    reply or a rejected document fails only that batch. When strict ordering is required, set
    ``stop_on_failure`` to fail the job instead.

    Tasks write receipts incrementally, so receipts survive a job failure. Delivery is at-least-once: a batch without
    a receipt is resent, followed by all later batches, which is safe because keyed writes are idempotent.
    Receipts include a payload digest, so a batch whose payload has changed is also resent.
    Keep ``spark.speculation`` disabled, or concurrent attempts of a task could deliver batches out of order.
    """
    spark = batches_df.sparkSession
    task_folder = HadoopPath(spark, receipts_dir).for_tasks()
    previous_receipts_df = _read_latest_receipts(spark, receipts_dir)
    run_no = (previous_receipts_df.agg(F.max("run_no")).first()[0] or 0) + 1

    def send_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        receipts = []
        try:
            for batch in (
                row
                for record_batch in record_batches
                for row in record_batch.to_pylist()
            ):
                try:
                    _send_batch(sender, batch, batch.pop("payload"))
                except Exception as exc:
                    if stop_on_failure:
                        raise
                    batch["error"] = f"{type(exc).__name__}: {exc}"
                receipts.append(batch | {"run_no": run_no})
                if len(receipts) == _RECEIPTS_PER_FILE:
                    _write_receipts(task_folder, receipts)
                    receipts = []
        finally:
            _write_receipts(task_folder, receipts)
        return iter(())

    pending_df = (
        batches_df.select(*BATCH_KEY, F.sha2("payload", 256).alias("digest"), "payload")
        .join(
            previous_receipts_df.filter("is_delivered"),
            [*BATCH_KEY, "digest"],
            "left_anti",
        )
        .repartition("index_name", "doc_type")
        .sortWithinPartitions(*BATCH_KEY)
    )
    pending_df.mapInArrow(send_partition, "sent int").write.format("noop").mode(
        "append"
    ).save()
    results_df = batches_df.select(*BATCH_KEY).join(
        _read_latest_receipts(spark, receipts_dir), BATCH_KEY
    )
    return results_df.selectExpr(
        *BATCH_KEY, "if(is_delivered, 'delivered', 'failed') AS status", "error"
    )


@dataclass(frozen=True)
class HttpService:
    """HTTP client for a search service that accepts newline-delimited JSON at ``<url>/_bulk``."""

    url: str
    headers: dict[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60.0
    open_request: Callable = urlopen

    def __call__(self, payload: str) -> Reply:
        headers = {"Content-Type": "application/x-ndjson", **self.headers}
        request = Request(f"{self.url.rstrip('/')}/_bulk", payload.encode(), headers)
        with self.open_request(request, timeout=self.timeout_seconds) as response:
            items = [item["index"] for item in json.load(response)["items"]]
        return [
            (item["status"], json.dumps(item["error"]) if "error" in item else None)
            for item in items
        ]


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts per document and the initial backoff delay, which doubles after each attempt."""

    attempts: int = 5
    pause_seconds: float = 0.5


def _call_service(service: Service, entries: list[str]) -> Reply:
    """Send one bulk request and return per-document results. A request-level failure applies to every document."""
    try:
        return _validate_reply(
            service("".join(f"{entry}\n" for entry in entries)), len(entries)
        )
    except (OSError, HTTPException) as exc:
        return [(exc.code if isinstance(exc, HTTPError) else 503, str(exc))] * len(
            entries
        )
    except (ValueError, LookupError, TypeError) as exc:
        return [(502, f"unreadable reply: {exc!r}")] * len(entries)


def _deliver_with_retries(
    service: Service, entries: list[str], retry_policy: RetryPolicy
) -> list[dict]:
    results, pending_indices = {}, range(len(entries))
    for attempt in range(1, retry_policy.attempts + 1):
        reply = _call_service(service, [entries[i] for i in pending_indices])
        for i, (code, error) in zip(pending_indices, reply, strict=True):
            results[i] = {"attempts": attempt, "code": code, "error": error}
        pending_indices = [
            i for i in pending_indices if results[i]["code"] in _RETRYABLE_STATUS_CODES
        ]
        if not pending_indices or attempt == retry_policy.attempts:
            break
        time.sleep(retry_policy.pause_seconds * 2 ** (attempt - 1))
    return list(results.values())


def deliver_entries(
    entries_df: DataFrame, service: Service, retry_policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Send bulk entries, retry transient failures, and return each document's delivery status.

    Evaluating the result triggers delivery, so write it only once. Documents have explicit IDs, so task retries
    are idempotent. If every document in a request exhausts its retries, the service is considered down, and
    the task sends subsequent requests without retries until it receives a success or a non-retryable status.
    """
    result_schema = pa.schema(
        [("attempts", pa.int32()), ("code", pa.int32()), ("error", pa.string())]
    )

    def deliver_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        is_service_down = False
        for record_batch in record_batches:
            for offset in range(0, record_batch.num_rows, BULK_SIZE):
                batch = record_batch.slice(offset, BULK_SIZE)
                results = _deliver_with_retries(
                    service,
                    batch["entry"].to_pylist(),
                    RetryPolicy(attempts=1) if is_service_down else retry_policy,
                )
                is_service_down = all(
                    result["code"] in _RETRYABLE_STATUS_CODES for result in results
                )
                columns = [
                    batch["index_name"],
                    batch["doc_key"],
                    *pa.RecordBatch.from_pylist(results, result_schema).columns,
                ]
                yield pa.record_batch(
                    columns, ["index_name", "doc_key", *result_schema.names]
                )

    report_df = entries_df.select("index_name", "doc_key", "entry").mapInArrow(
        deliver_partition,
        "index_name string, doc_key string, attempts int, code int, error string",
    )
    status = F.when(F.col("code").between(200, 299), "delivered").otherwise("failed")
    return report_df.select(
        "index_name", "doc_key", status.alias("status"), "attempts", "code", "error"
    )
