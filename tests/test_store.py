"""Tests for the result store, the CSV export built on it, and scratch storage."""

import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import collect_rows, stop_at_commit, table
from wattledger.errors import InputError
from wattledger.scratch import get_shared_folder
from wattledger.session import settings

SCHEMA = "month date, n int"
JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)
ANCIENT = date(1, 2, 1)


def test_table_can_be_overwritten_by_query_that_reads_it(spark, open_store):
    first = open_store().save("t", table(spark, "n int", [(1,)]))
    second = open_store().save("t", first.selectExpr("n + 1 AS n"))
    assert (
        collect_rows(first),
        collect_rows(second),
        collect_rows(open_store().read("t")),
    ) == ([(1,)], [(2,)], [(2,)])
    assert len(open_store().superseded("t")) == 1


def test_only_specified_partitions_are_overwritten(spark, open_store):
    initial = [(None, 0), (ANCIENT, 1), (JANUARY, 2), (FEBRUARY, 3)]
    assert (
        collect_rows(open_store().save("t", table(spark, SCHEMA, initial), by="month"))
        == initial
    )
    with open_store().commit() as commit:
        replacement = table(spark, SCHEMA, [(None, 4)])
        commit.replace_partitions("t", replacement, "month", [None, ANCIENT, FEBRUARY])
        commit.append("t", table(spark, SCHEMA, [(JANUARY, 5)]), by="month")
    assert collect_rows(open_store().read("t")) == [
        (None, 4),
        (JANUARY, 2),
        (JANUARY, 5),
    ]
    assert collect_rows(open_store().read("t", [None, FEBRUARY])) == [(None, 4)]


def test_compaction_reduces_folder_count_and_preserves_rows_and_progress(
    spark, open_store
):
    store = open_store()
    for n in range(2):
        with store.commit() as commit:
            commit.append(
                "t", table(spark, SCHEMA, [(JANUARY, n), (FEBRUARY, n)]), by="month"
            )
            commit.progress["batch"] = n
    original_rows = collect_rows(store.read("t"))
    for partitions, n_folders in (([JANUARY], 3), (None, 2)):
        store.compact("t", partitions)
        assert (collect_rows(store.read("t")), store.progress) == (
            original_rows,
            {"batch": 1},
        )
        assert len(store.folders("t")) == n_folders


def test_skewed_partition_is_written_by_multiple_tasks_even_with_duplicate_rows(
    spark, open_store
):
    duplicates = spark.range(1000, numPartitions=16).selectExpr(
        "DATE '2026-01-01' AS month", "1 AS n"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        stored = open_store().save("t", duplicates, by="month")
    assert stored.count() == 1000 and 1 < len(stored.inputFiles()) <= 4


def test_failed_commit_leaves_tables_and_progress_unchanged(spark, open_store):
    store = open_store()
    store.save("a", table(spark, "n int", [(1,)]))
    with stop_at_commit(), store.commit() as commit:
        commit.replace("a", table(spark, "n int", [(2,)]))
        commit.replace("b", table(spark, "n int", [(2,)]))
        commit.progress["step"] = 2
    for reader in (store, open_store()):
        assert (collect_rows(reader.read("a")), reader.has("b"), reader.progress) == (
            [(1,)],
            False,
            {},
        )


def test_conflicting_concurrent_write_is_rejected(spark, open_store):
    first_writer = open_store()
    second_writer = open_store()
    first_writer.save("t", table(spark, "n int", [(1,)]))
    with pytest.raises(FileExistsError):
        second_writer.save("t", table(spark, "n int", [(2,)]))
    assert collect_rows(open_store().read("t")) == [(1,)]


def test_append_rejects_schema_mismatch(spark, open_store):
    open_store().save("t", table(spark, "n int", [(1,)]))
    with pytest.raises(InputError, match="laid out"), open_store().commit() as commit:
        commit.append("t", table(spark, "n string", [("x",)]))


def test_empty_partitioned_table_preserves_schema(spark, open_store):
    stored = open_store().save("t", table(spark, SCHEMA, []), by="month")
    assert (stored.dtypes, collect_rows(stored)) == (
        [("month", "date"), ("n", "int")],
        [],
    )


def test_existing_files_in_output_folder_are_preserved(spark, open_store):
    existing_file = Path(open_store().path.removeprefix("file:"), "t", "keep.txt")
    existing_file.parent.mkdir(parents=True)
    existing_file.write_text("mine")
    for _ in range(2):
        open_store().save("t", table(spark, "n int", [(1,)]))
    assert existing_file.read_text() == "mine"
    assert all("keep.txt" not in path for path in open_store().superseded("t"))


def test_csv_round_trip_preserves_special_characters(spark, open_store):
    rng = random.Random(0)
    tokens = [*'",\n\r\\ #\t\0x😀\ufeff', "\r\n", "NA"]
    strings = ["".join(rng.choices(tokens, k=rng.randrange(1, 5))) for _ in range(6000)]
    rows = [(i, strings[2 * i], strings[2 * i + 1]) for i in range(3000)]
    with open_store().commit() as commit:
        df = table(spark, "i int, a string, b string", rows)
        assert collect_rows(commit.replace("t", df, file_format="csv")) == rows


def test_cluster_requires_shared_checkpoint_dir():
    sc = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))
