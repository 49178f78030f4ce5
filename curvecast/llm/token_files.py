"""Read and write a corpus as files of Simple-8b encoded token ids.

A file is a sequence of little-endian 64-bit integers:

    magic | encoded words | block word offsets, plus the end offset | document ids | document lengths | footer

The footer holds the word, block and document counts, followed by the magic bytes. The Parquet table ``manifest``
lists a folder's files in order. It is written last, and unlisted files, such as orphans from a failed
task, are not part of the output.
"""

import itertools
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curvecast.filesystem import HadoopPath
from curvecast.kernels.batches import runs
from curvecast.llm import simple8b
from curvecast.llm.frames import make_text_udf, iter_text_chunks, text_or_empty
from curvecast.llm.simple8b import IDS_PER_BLOCK
from curvecast.llm.tokenizing import make_document_encoder
from curvecast.llm.words import lengths_to_offsets, slice_by_weight, to_blobs
from curvecast.operators.skew import with_prefix_sums
from curvecast.session import checkpoint_and_release

MAGIC = b"S8BTOK01"
IDS_PER_FILE = 2**28

_DOCUMENTS_PER_FILE = 2**21
_IDS_PER_READ = 2**19
_NULL_ID_SENTINEL = np.iinfo(np.int64).min


class EncodedBatch(NamedTuple):
    """A batch of consecutive documents with their token ``ids`` concatenated."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray


def write_file(
    stream: pa.NativeFile, batches: Iterator[EncodedBatch], ids_per_file: int
) -> tuple[int, int]:
    """Write ``batches`` until they are exhausted or the file is full. Return the document and token counts."""
    doc_ids = []
    lengths = []
    block_sizes = []
    buffered_ids = np.zeros(0, np.uint32)
    n_documents = n_ids = 0

    def write_blocks(ids: np.ndarray) -> None:
        words, sizes = simple8b.encode(ids)
        stream.write(words.tobytes())
        block_sizes.append(sizes)

    stream.write(MAGIC)
    for batch in batches:
        doc_ids.append(batch.doc_ids)
        lengths.append(batch.lengths)
        buffered_ids = np.concatenate([buffered_ids, batch.ids])
        full_blocks, buffered_ids = np.split(
            buffered_ids, [len(buffered_ids) - len(buffered_ids) % IDS_PER_BLOCK]
        )
        write_blocks(full_blocks)
        n_documents = n_documents + len(batch.doc_ids)
        n_ids = n_ids + len(batch.ids)
        if n_ids >= ids_per_file or n_documents >= _DOCUMENTS_PER_FILE:
            break
    write_blocks(buffered_ids)
    offsets = lengths_to_offsets(np.concatenate(block_sizes))
    footer = [offsets[-1], len(offsets) - 1, n_documents]
    stream.write(
        np.concatenate([offsets, *doc_ids, *lengths, footer]).astype("<i8").tobytes()
        + MAGIC
    )
    return n_documents, n_ids


class TokenFile:
    """Random-access token file reader. Document ``doc_ids[i]`` spans token positions ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        n_int64s = stream.size() // 8
        if n_int64s < 6 or {
            stream.read_at(8, 0),
            stream.read_at(8, stream.size() - 8),
        } != {MAGIC}:
            raise ValueError("not a whole token file")
        n_words, n_blocks, n_documents = self._numbers(n_int64s - 4, 3).tolist()
        index = self._numbers(1 + n_words, n_blocks + 1 + 2 * n_documents)
        self._offsets, self.doc_ids, lengths = np.split(
            index, [n_blocks + 1, n_blocks + 1 + n_documents]
        )
        self.bounds = lengths_to_offsets(lengths)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at ``start:end``, reading only the blocks that contain them."""
        first_block, offset_in_block = divmod(start, IDS_PER_BLOCK)
        offsets = self._offsets[first_block : -(-end // IDS_PER_BLOCK) + 1]
        words = self._numbers(1 + offsets[0], offsets[-1] - offsets[0]).view("<u8")
        return simple8b.decode(words, offsets - offsets[0])[
            offset_in_block : offset_in_block + end - start
        ]

    def _numbers(self, start: int, count: int) -> np.ndarray:
        return np.frombuffer(
            self._stream.read_at(8 * int(count), 8 * int(start)), "<i8"
        )


def token_count(spark: SparkSession, tokenizer_file: str) -> Column:
    """Count the token ids that ``write_tokens`` writes for the ``text`` column, including the end-of-document id."""
    encode = make_document_encoder(spark, tokenizer_file, 0)
    return make_text_udf(lambda texts: pa.array(encode(texts)[1]), "bigint")(
        text_or_empty()
    )


def _assign_parts_by_partition(rows: DataFrame) -> DataFrame:
    return rows.select(
        "doc_id", "text", F.format_string("%010d", F.spark_partition_id()).alias("part")
    )


def _assign_parts_by_doc_id(rows: DataFrame) -> DataFrame:
    with_tiebreaker = rows.withColumn("tie", F.xxhash64("text"))
    return _assign_parts_by_partition(
        with_tiebreaker.repartitionByRange("doc_id", "tie").sortWithinPartitions(
            "doc_id", "tie"
        )
    )


def _assign_parts_by_storage_order(rows: DataFrame) -> DataFrame:
    """Add a ``part`` key whose sort order matches the table's storage order.

    Spark reads file splits in arbitrary order, but reads each split sequentially and numbers the files of a sorted
    table in order. Falls back to partition order for rows not read directly from the files of a single table.
    """
    file_name = F.input_file_name()
    block_start = F.input_file_block_start()
    part = F.format_string(
        "%06d %s %020d %010d",
        F.length(file_name),
        file_name,
        block_start,
        F.spark_partition_id(),
    )
    try:
        return rows.withColumn("part", part)
    except AnalysisException as error:
        if error.getCondition() != "MULTI_SOURCES_UNSUPPORTED_FOR_EXPRESSION":
            raise
        return _assign_parts_by_partition(rows)


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    ids_per_file: int = IDS_PER_FILE,
    keep_order: bool = False,
) -> DataFrame:
    """Tokenize each row's full text, append ``end_id`` and write the ids to ``folder`` in ascending ``doc_id`` order.

    With ``keep_order``, the order of ``docs`` (a sorted DataFrame or a table written from one) is preserved instead,
    without a shuffle. Use this to carry a training order through to the files.

    ``tokenizer_file`` is a ``tokenizers`` JSON file and is only needed on the driver. A file is closed after the
    batch that reaches ``ids_per_file``. Returns the manifest: one row per ``file`` with its 1-based ``number``,
    ``n_documents``, ``n_tokens`` and global token offset ``start``.

    Null or empty text is encoded as just ``end_id``. Duplicate rows are written too, so a data mixture keeps its
    weights. When sorting by id, nulls come first and ties are broken by a hash of the text. Empty input produces an
    empty manifest. Extra columns are ignored, regardless of their names. Raises ``FileExistsError`` if the folder
    already has a manifest.
    """
    spark = docs.sparkSession
    manifest_path = f"{folder}/manifest"
    if HadoopPath(spark, manifest_path).exists():
        raise FileExistsError(f"{folder} already holds token files")
    files = HadoopPath(spark, folder).for_tasks()
    encode = make_document_encoder(spark, tokenizer_file, end_id)

    def encode_chunk(chunk: pa.RecordBatch) -> EncodedBatch:
        ids, lengths = encode(chunk["text"])
        return EncodedBatch(
            np.array(chunk["doc_id"].fill_null(_NULL_ID_SENTINEL)), lengths, ids
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keyed_batches = (
            (part, batch[row_slice])
            for batch in batches
            for part, row_slice in runs(batch["part"])
        )
        for part, group in itertools.groupby(keyed_batches, lambda pair: pair[0]):
            encoded_batches = map(
                encode_chunk, iter_text_chunks(batch for _, batch in group)
            )
            for file_index, first_batch in enumerate(encoded_batches):
                entry = {
                    "part": part,
                    "place": file_index,
                    "file": f"tokens-{uuid.uuid4().hex}.s8b",
                }
                with files.create(entry["file"]) as stream:
                    n_documents, n_ids = write_file(
                        stream,
                        itertools.chain([first_batch], encoded_batches),
                        ids_per_file,
                    )
                yield pa.RecordBatch.from_pylist(
                    [entry | {"n_documents": n_documents, "n_tokens": n_ids}]
                )

    rows = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    schema = (
        "part string, place bigint, file string, n_documents bigint, n_tokens bigint"
    )
    written_files = checkpoint_and_release(
        (_assign_parts_by_storage_order if keep_order else _assign_parts_by_doc_id)(
            rows
        ).mapInArrow(write_partition, schema)
    )
    with_offsets = with_prefix_sums(
        written_files, [], ["part", "place"], earlier=F.lit(1), start=F.col("n_tokens")
    )
    manifest = with_offsets.selectExpr(
        "file", "n_documents", "n_tokens", "earlier + 1 AS number", "start"
    )
    manifest.write.parquet(manifest_path)
    return spark.read.schema(manifest.schema).parquet(manifest_path)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read the token files in ``folder`` as one row per document.

    Each row has ``doc_id``, the global token offset ``start``, ``n_tokens``, and ``ids`` packed as
    little-endian unsigned 32-bit integers. A truncated file raises an error.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    files = HadoopPath(spark, folder).for_tasks()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with files.open(entry["file"]) as stream:
                reader = TokenFile(stream)
                doc_ids, lengths = pa.array(
                    reader.doc_ids, mask=reader.doc_ids == _NULL_ID_SENTINEL
                ), np.diff(reader.bounds)
                for row_slice in slice_by_weight(lengths, _IDS_PER_READ):
                    ids = to_blobs(
                        reader.ids(
                            reader.bounds[row_slice.start],
                            reader.bounds[row_slice.stop],
                        ),
                        lengths[row_slice],
                    )
                    columns = [
                        doc_ids[row_slice],
                        entry["start"] + reader.bounds[row_slice],
                        lengths[row_slice],
                        ids,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "ids"]
                    )

    partitioned_by_file = manifest.repartitionById(
        max(1, manifest.count()), F.col("number").cast("int")
    )
    return partitioned_by_file.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
