"""Parallel writer that produces one text file per symbol, named after the symbol."""

import hashlib
import itertools
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame

from curvecast.filesystem import HadoopPath
from curvecast.kernels.batches import runs
from curvecast.session import checkpoint

# Table in the export directory that maps escaped file names to original names. Escaped names never contain "@".
NAME_TABLE = "@names"
NAME_TABLE_SCHEMA = "file_name string, true_name string"

_MAX_STEM_LENGTH = 100


def safe_file_name(stem: str) -> str:
    """Convert ``stem`` to a portable file name that prevents path traversal and is not treated as hidden.

    Ordinary symbols are unchanged. Other characters are percent-encoded, including non-ASCII letters, because a JVM
    in an ASCII locale cannot open such paths. Empty or overlong names become a digest plus the escaped name's tail.
    """
    escaped = re.sub(r"^(?=[._])", "%", quote(stem, safe=""))
    if 0 < len(escaped) <= _MAX_STEM_LENGTH:
        return escaped
    return f"%%{hashlib.sha256(stem.encode()).hexdigest()}{escaped[-16:]}"


def write_named_files(
    lines_df: DataFrame,
    output_dir: str,
    name_col: str,
    suffix: str = "",
    header: str | None = None,
) -> None:
    """Write ``line_text``, ordered by ``line_no``, to one file per distinct value of ``name_col``.

    Lines are streamed, so memory usage does not grow with file size. Null lines are skipped, so a null
    ``line_text`` can be used to create an empty file. Any escaped file names are recorded in ``NAME_TABLE``.
    """
    task_folder = HadoopPath(lines_df.sparkSession, output_dir).for_tasks()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            (stem, batch["line_text"][row_slice])
            for batch in batches
            for stem, row_slice in runs(batch[name_col])
        )
        for stem, group in itertools.groupby(chunks, key=lambda chunk: chunk[0]):
            with task_folder.create(safe_file_name(stem) + suffix) as file:
                if header is not None:
                    file.write(f"{header}\n".encode())
                for _, lines in group:
                    text = "\n".join([*lines.drop_null().to_pylist(), ""])
                    # Readers strip a file's leading byte order mark, so write an extra one if the data starts with one.
                    file.write(
                        text.encode(
                            "utf-8-sig"
                            if text.startswith("\ufeff") and not file.tell()
                            else "utf-8"
                        )
                    )
            if safe_file_name(stem) != stem:
                yield pa.record_batch(
                    {
                        "file_name": [safe_file_name(stem) + suffix],
                        "true_name": [stem + suffix],
                    }
                )

    sorted_df = (
        lines_df.repartition(name_col)
        .sortWithinPartitions(name_col, "line_no")
        .select(name_col, "line_text")
    )
    name_mapping_df = checkpoint(
        sorted_df.mapInArrow(write_partition, NAME_TABLE_SCHEMA)
    )
    if name_mapping_df.count():
        name_mapping_df.write.parquet(f"{output_dir}/{NAME_TABLE}")
