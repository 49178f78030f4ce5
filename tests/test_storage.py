"""Tests for versioned tables, per-ticker files and the shared scratch directory."""

import json
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest

from curvecast.jobs.index import write_bulk_files
from curvecast.jobs.prices import PriceTable
from curvecast.operators.versions import current_documents
from curvecast.session import new_scratch_path, get_shared_folder
from curvecast.sinks import tables
from curvecast.sinks.files import safe_file_name, write_named_files
from curvecast.sinks.tables import FileSet, Journal, KeyedTable, Table
from curvecast.sources.files import read_bulk_files, read_lines, read_ticker_list
from curvecast.sources.tables import table
from tests.compare import assert_same_rows, column_values, grouped, rows_of


def pairs(spark, **values):
    return spark.sql(f"VALUES {', '.join(map(str, values.items()))} AS t(k, v)")


def as_dict(df) -> dict:
    items = [(row["k"], row["v"]) for row in rows_of(df)]
    assert len(items) == len(dict(items))
    return dict(items)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(pairs(spark, a=1))
    with pytest.raises(Exception, match="broken"):
        Table(spark, str(tmp_path)).replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('broken'), id) AS v")
        )
    assert as_dict(Table(spark, str(tmp_path)).read()) == {"a": 1}
    reopened = Table(spark, str(tmp_path))
    assert reopened.unused_folders() == []
    assert as_dict(reopened.replace(pairs(spark, b=2))) == {"b": 2}
    assert reopened.unused_folders() == sorted(
        {str(path) for path in tmp_path.glob("v*")} - {*reopened.folders()}
    )


def test_read_before_write_and_concurrent_write_raise(spark, tmp_path):
    first_writer = Table(spark, str(tmp_path))
    second_writer = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        first_writer.read()
    first_writer.replace(pairs(spark, a=1))
    with pytest.raises(FileExistsError):
        second_writer.replace(pairs(spark, a=2))


def test_partition_size_stays_bounded_as_price_table_grows(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(tables, "BYTES_PER_COMBINE", 20_000, raising=False)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)

    def measure_max_partition_rows(num_rows: int) -> int:
        bars_df = spark.range(num_rows).selectExpr(
            "string(id) AS ticker",
            "date'2025-01-02' AS trade_date",
            "id AS bar_id",
            "1D open_price",
            "2D close_price",
        )
        price_table = PriceTable(spark, f"{tmp_path}/{num_rows}")
        price_table.start_from(bars_df)
        price_table.merge(bars_df.filter("bar_id % 2 = 0"))
        rows = rows_of(
            price_table.read().selectExpr("origin", "spark_partition_id() AS task")
        )
        assert sorted(column_values(rows, "origin")) == ["file"] * (num_rows // 2) + [
            "replaced"
        ] * (num_rows // 2)
        price_table.read().explain()
        assert "Aggregate" not in capsys.readouterr().out.partition("Exchange")[2]
        return np.bincount(column_values(rows, "task")).max()

    assert measure_max_partition_rows(40_000) < 1.5 * measure_max_partition_rows(10_000)


def test_compaction_preserves_upserts_deletes_and_old_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "PARTS_PER_MERGE", 2)
    keyed_table = KeyedTable(spark, str(tmp_path), ["k"])
    keyed_table.upsert(pairs(spark, a=0, gone=0, back=0, kept=0))
    snapshot_df = keyed_table.read()
    snapshot_files = set(tmp_path.rglob("*"))
    keyed_table.upsert(pairs(spark, a=1))
    keyed_table.upsert(
        pairs(spark, a=2), delete=pairs(spark, gone=0, back=0).select("k"), mark="here"
    )
    keyed_table.upsert(pairs(spark, a=3))
    keyed_table.upsert(pairs(spark, back=4))
    reopened = KeyedTable(spark, str(tmp_path), ["k"])
    assert (as_dict(reopened.read()), reopened.mark) == (
        {"a": 3, "back": 4, "kept": 0},
        "here",
    )
    assert as_dict(reopened.read(only=pairs(spark, a=0, gone=0).select("k"))) == {
        "a": 3
    }
    assert len(Table(spark, str(tmp_path)).folders()) == 2
    with pytest.raises(ValueError, match="changes by key"):
        Table(spark, str(tmp_path)).read()
    assert set(as_dict(snapshot_df).values()) == {0} and snapshot_files <= set(
        tmp_path.rglob("*")
    )


def test_full_compaction_drops_tombstones(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "PARTS_PER_MERGE", 2)
    keyed_table = KeyedTable(spark, str(tmp_path), ["k"])
    keyed_table.upsert(pairs(spark, a=0, gone=0))
    keyed_table.upsert(pairs(spark, a=1), delete=pairs(spark, gone=0).select("k"))
    assert as_dict(spark.read.parquet(*Table(spark, str(tmp_path)).folders())) == {
        "a": 1
    }


def test_file_set_finds_latest_version_after_each_write(spark, tmp_path):
    for version in range(20):
        assert FileSet(spark, str(tmp_path)).version == version
        FileSet(spark, str(tmp_path)).replace(lambda folder: None)


def test_journal_deduplicates_by_id(spark, tmp_path):
    for batch_df in (
        pairs(spark, a=5, b=7),
        pairs(spark, b=7, late=1),
        pairs(spark, a=5).limit(0),
    ):
        journal = Journal(spark, str(tmp_path), "v")
        journal.append(journal.unseen(batch_df.union(batch_df)))
    assert as_dict(journal.read()) == {"a": 5, "b": 7, "late": 1}
    assert as_dict(journal.read(after_version=1)) == {"late": 1}


@pytest.mark.parametrize(
    "name", ["../up", "/root", ".", "..", "_hidden", "a\\b", "c:d", "x\0y"]
)
def test_safe_file_name_prevents_path_traversal_and_hidden_files(name):
    assert safe_file_name(name)[0] not in "._" and not set(safe_file_name(name)) & set(
        "/\\:\0"
    )


def test_named_files_round_trip_across_input_splits(spark, tmp_path, configured):
    lines = [
        ("BRK.B.csv", line_no, "" if line_no % 9 == 0 else f"line {line_no}")
        for line_no in range(3000)
    ]
    lines += [
        (name, 0, name) for name in ("../up.csv", "A+B %41.csv", "_é.csv", "\ufeff.csv")
    ]
    configured(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "700",
            "spark.sql.files.maxPartitionBytes": "3000",
        }
    )
    folder = tmp_path / "odd folder"
    lines_df = spark.createDataFrame(
        lines[::-1], "file_name string, line_no int, line_text string"
    )
    write_named_files(lines_df, str(folder), "file_name")
    assert (folder / "BRK.B.csv").read_text().startswith("\nline 1\nline 2\n")
    assert len(list(folder.glob("*.csv"))) == 5 and list(tmp_path.iterdir()) == [folder]
    actual_rows = rows_of(read_lines(spark, str(folder), whole_file_bytes=11))
    assert sorted(tuple(row.values()) for row in actual_rows) == sorted(lines)


@pytest.mark.parametrize("whole_file_bytes", [0, 1000])
def test_line_endings_are_consistent_across_whole_file_and_split_reads(
    spark, tmp_path, whole_file_bytes
):
    for name, content in {
        "mixed": b"\xef\xbb\xbfa\r\nb\rc\n\n",
        "100%": b"d",
        "empty": b"",
        "blank": b"\n",
    }.items():
        (tmp_path / name).write_bytes(content)
    rows_by_file = grouped(
        rows_of(read_lines(spark, str(tmp_path), "", whole_file_bytes)),
        "file_name",
        "line_no",
    )
    lines_by_file = {
        name: column_values(rows, "line_text").tolist()
        for name, rows in rows_by_file.items()
    }
    assert lines_by_file == {"mixed": ["a", "b", "c", ""], "100%": ["d"], "blank": [""]}


def test_ticker_list_is_read_verbatim(spark, tmp_path):
    (tmp_path / "list.csv").write_bytes(
        b'\xef\xbb\xbfAA\r\nbb ,"Made Up, Inc."\n\n,nameless\n"C,D"\nAA'
    )
    tickers = column_values(
        rows_of(read_ticker_list(spark, str(tmp_path / "list.csv"))), "ticker"
    )
    assert sorted(tickers) == ['"C', "AA", "AA", "bb "]


def test_bulk_files_are_strict_json_and_splittable(
    spark, run, quirky_dir, tmp_path, configured
):
    documents_df = current_documents(table(spark, quirky_dir, "index_writes"))
    folder = write_bulk_files(documents_df, str(tmp_path))
    for file in Path(folder).glob("part-*"):
        lines = [
            json.loads(line, parse_constant=pytest.fail)
            for line in file.read_text().splitlines()
        ]
        for action, body in zip(lines[::2], lines[1::2], strict=True):
            assert action["index"]["_id"].startswith(body["ticker"] + ":")
    configured({"spark.sql.files.maxPartitionBytes": "3001"})
    exported = rows_of(read_bulk_files(spark, folder))
    assert_same_rows(exported, run("export_bulk_documents", quirky_dir))
    reasons = column_values(
        rows_of(Table(spark, f"{tmp_path}/quarantine").read()), "reason"
    )
    assert set(reasons) == {"no_document", "bad_type"}
    assert len(exported) + len(reasons) == documents_df.count()


def mock_session_without_folder(
    master: str, configured_folder: str | None = None
) -> Mock:
    session = Mock()
    session.conf.get.return_value = configured_folder
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_path_uses_configured_shared_folder():
    session = mock_session_without_folder("yarn", "hdfs:///shared")
    assert new_scratch_path(session, "x").startswith("hdfs:///shared/")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_shared_folder(mock_session_without_folder("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session_without_folder("yarn"))
