"""Tests for landing folders, output folders and table storage."""

import hashlib
from datetime import date

import pytest
from pyspark.sql.functions import assert_true, col, concat, lit, raise_error, rand

from hazelot.session import CHECKPOINT_SETTING, new_scratch_folder
from hazelot.sources import tables
from hazelot.sources.csv_files import read_csv_typed
from hazelot.sources.keyed_table import KeyedTable
from hazelot.sources.landing import compute_checksums, list_files, restore_folder
from hazelot.sources.tables import ConcurrentWriteError, FileTable, Table, scan_table
from tests.support import (
    simulate_crash,
    create_df,
    write_files,
    list_file_names,
    collect_sorted_rows,
    utc,
)


def with_injected_failure(df):
    return df.filter(assert_true(rand() < 0).isNull())


def test_list_files_includes_all_files_and_skips_subfolders(spark, tmp_path):
    write_files(
        tmp_path, {"_a.csv": "1", ".b": "22", "empty.csv": "", "ใหม่ [1].csv": "333"}
    )
    write_files(tmp_path / "transformed", {"inner.csv": "x"})
    listed_files = collect_sorted_rows(
        list_files(spark, str(tmp_path)), "file_name", "size_bytes"
    )
    assert listed_files == [
        (".b", 2),
        ("_a.csv", 1),
        ("empty.csv", 0),
        ("ใหม่ [1].csv", 3),
    ]


def test_list_files_returns_no_rows_for_missing_or_empty_folder(spark, tmp_path):
    assert (
        list_files(spark, str(tmp_path)).count()
        == list_files(spark, f"file://{tmp_path}/missing").count()
        == 0
    )


def test_restore_folder_does_not_overwrite_existing_files(spark, tmp_path):
    write_files(tmp_path, {"a.csv": "landed"})
    restore_folder(
        create_df(
            spark,
            "file_name string, content binary",
            [("a.csv", b"new"), ("b.gz", b"b")],
        ),
        str(tmp_path),
    )
    expected_checksums = [
        (name, hashlib.sha256(content).hexdigest())
        for name, content in [("a.csv", b"landed"), ("b.gz", b"b")]
    ]
    assert (
        collect_sorted_rows(compute_checksums(list_files(spark, str(tmp_path))))
        == expected_checksums
    )
    assert list_file_names(tmp_path) == ["a.csv", "b.gz"]


def test_restore_folder_reports_invalid_names_and_restores_valid_files(spark, tmp_path):
    archive_df = create_df(
        spark,
        "file_name string, content binary",
        [(name, b"") for name in ("../out", "x" * 256, "a")],
    )
    assert collect_sorted_rows(
        restore_folder(archive_df, f"{tmp_path}/in"), "file_name"
    ) == [("../out",), ("x" * 256,)]
    assert (list_file_names(tmp_path), list_file_names(tmp_path / "in")) == (
        ["in"],
        ["a"],
    )


def test_table_overwrite_is_atomic(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.overwrite(spark.range(2), {"note": 1})
    snapshot_df = table.read()
    with pytest.raises(Exception, match="is not true"):
        table.overwrite(with_injected_failure(spark.range(9)), {"note": 2})
    assert (collect_sorted_rows(table.read()), table.properties()) == (
        [(0,), (1,)],
        {"note": 1},
    )
    table.overwrite(table.read().withColumn("id", col("id") + 10))
    assert (collect_sorted_rows(table.read()), collect_sorted_rows(snapshot_df)) == (
        [(10,), (11,)],
        [(0,), (1,)],
    )


def test_publish_with_stale_manifest_raises_concurrent_write_error(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    stale_manifest = table.manifest()
    table.overwrite(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        table.publish(stale_manifest, folders=[])
    assert table.read().count() == 1


def test_file_table_appends_replaces_and_compacts(spark, tmp_path):
    def create_rows_df(*rows):
        return create_df(spark, "file_name string, n bigint", rows)

    def create_files_df(names):
        return create_df(spark, "file_name string", [(name,) for name in names])

    table = FileTable(spark, str(tmp_path), {"n": "bigint"})
    assert table.read().dtypes == create_rows_df().dtypes
    table.append(create_rows_df(("a", 1), ("a", 1), ("b", 2)), create_files_df("abe"))
    table.replace_files(create_rows_df(("a", 3)), create_files_df("ab"))
    table.append(create_rows_df(("c", 4)), create_files_df("c"))
    table.replace_files(create_rows_df(("a", 5)), create_files_df("a"))
    for _ in range(2):
        assert collect_sorted_rows(table.read()) == [("a", 5), ("c", 4)]
        assert collect_sorted_rows(table.unloaded(create_files_df("abcde"))) == [("d",)]
        table.compact()
    assert len(table.manifest()["loads"]) == 1
    with pytest.raises(ValueError, match="the table holds"):
        table.append(create_files_df("d"), create_files_df("d"))


def create_daily_batch(spark, file_name, days):
    rows = [(file_name, date(2024, 1, day), n) for n, day in enumerate(days)]
    return create_df(spark, "file_name string, date date, n bigint", rows), create_df(
        spark, "file_name string", [(file_name,)]
    )


def test_sql_on_catalog_table_returns_current_snapshot(spark, tmp_path, monkeypatch):
    table = FileTable(
        spark,
        f"{tmp_path}/files",
        {"date": "date", "n": "bigint"},
        "default.by_name",
        hidden=["n"],
    )
    operations = [
        (table.append, "empty", [], 0),
        (table.append, "a", [1, 2], 2),
        (FileTable(spark, table.path).append, "b", [2, 3], 4),
        (table.replace_files, "a", [4], 3),
        (table.overwrite, "c", [5], 1),
    ]
    for write_batch, file_name, days, expected_count in operations:
        write_batch(*create_daily_batch(spark, file_name, days))
        sql_rows = collect_sorted_rows(spark.sql("SELECT * FROM by_name"))
        assert (
            sql_rows == collect_sorted_rows(table.read(), "file_name", "date")
            and len(sql_rows) == expected_count
        )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "publish", simulate_crash)
        table.append(*create_daily_batch(spark, "d", [6]))
    assert spark.newSession().sql("SELECT * FROM by_name").count() == 1

    for row_count in (3, 0, 2):
        Table(spark, f"{tmp_path}/whole", "whole").overwrite(spark.range(row_count))
        assert spark.sql("SELECT * FROM whole").count() == row_count


def test_catalog_table_tracks_schema_changes_and_excludes_replaced_files(
    spark, tmp_path
):
    table = FileTable(spark, f"{tmp_path}/it's", name="changing")
    table.append(*create_daily_batch(spark, "a", [1]))
    batch_df, files_df = create_daily_batch(spark, "b", [2])
    table.append(batch_df.withColumn("note", lit("late")), files_df)
    assert collect_sorted_rows(spark.sql("SELECT file_name, note FROM changing")) == [
        ("a", None),
        ("b", "late"),
    ]

    table.overwrite(batch_df.withColumn("note", lit(7)), files_df)
    assert collect_sorted_rows(spark.sql("SELECT file_name, note FROM changing")) == [
        ("b", 7)
    ]
    assert spark.table("changing").inputFiles() == table.read().inputFiles()


def test_replace_files_rewrites_only_affected_partitions(spark, tmp_path):
    table = FileTable(spark, str(tmp_path))
    (first_df, first_files_df), (second_df, second_files_df) = create_daily_batch(
        spark, "a", [1]
    ), create_daily_batch(spark, "b", [1, 2])
    table.append(first_df.union(second_df), first_files_df.union(second_files_df))
    table.replace_files(*create_daily_batch(spark, "a", []))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(second_df)
    assert sorted(path.name for path in tmp_path.glob("rows/*/date=*")) == [
        "date=2024-01-01"
    ] * 2 + ["date=2024-01-02"]


def test_compaction_preserves_rows_and_deletes_only_own_loads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "ROWS_PER_COMPACTED_FILE", 50)
    FileTable(spark, str(tmp_path)).append(
        *create_daily_batch(spark, "earlier run", [1, 2])
    )
    table, [previous_load] = FileTable(spark, str(tmp_path)), list_file_names(
        tmp_path / "rows"
    )
    for file_name in "ab":
        table.append(*create_daily_batch(spark, file_name, [1] + [2] * 100))
    rows_before = collect_sorted_rows(table.read())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "publish", simulate_crash)
        table.compact()
    assert collect_sorted_rows(table.read()) == rows_before

    assert [folder.rpartition("/")[2] for folder in table.compact()] == [previous_load]
    assert (
        collect_sorted_rows(table.read()) == rows_before
        and len(list_file_names(tmp_path / "rows")) == 2
    )
    assert sum("2024-01-01" in path for path in table.read().inputFiles()) == 1
    table.append(*create_daily_batch(spark, "c", [1]))
    assert (table.loaded_files().count(), table.read().count()) == (
        4,
        len(rows_before) + 1,
    )


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    def create_batch(*rows):
        return create_df(
            spark,
            "key string, time timestamp, revision bigint",
            [(k, utc(t), r) for k, t, r in rows],
        )

    table = KeyedTable(spark, str(tmp_path), ["key"], "time", ["revision"])
    table.merge(create_batch())
    table.merge(
        create_batch(
            ("a", "2024-01-01", 1), ("a", "2024-01-02", 5), ("b", "2024-01-02", 1)
        )
    )
    files_before = set(table.read().inputFiles())
    table.merge(
        updates_df := create_batch(
            ("a", "2024-01-02", 2), ("b", "2024-01-02", 2), ("c", "2024-01-02", 2)
        )
    )
    assert len(files_before & set(table.read().inputFiles())) == 1
    expected = [
        ("a", 1, "kept"),
        ("a", 5, "updated"),
        ("b", 2, "updated"),
        ("c", 2, "inserted"),
    ]
    with pytest.raises(Exception, match="broken"):
        table.merge(
            updates_df.withColumn(
                "revision", raise_error(concat(lit("broken"), "key")).cast("bigint")
            )
        )
    assert collect_sorted_rows(table.read(), "key", "revision", "action") == expected
    table.merge(updates_df)
    assert collect_sorted_rows(table.read(), "key", "revision") == [
        row[:2] for row in expected
    ]


def test_scan_table_reads_versioned_parquet_and_catalog_tables(spark, tmp_path):
    Table(spark, f"{tmp_path}/versioned").overwrite(spark.range(1))
    spark.range(2).write.parquet(f"{tmp_path}/plain")
    spark.range(3).write.saveAsTable("catalogued")
    counts = [
        scan_table(spark, name).count()
        for name in (f"{tmp_path}/versioned", f"{tmp_path}/plain", "catalogued")
    ]
    assert counts == [1, 2, 3]


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_folder(spark, "x")
    second = new_scratch_folder(spark, "x")
    assert first != second
    assert second.startswith(
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
