"""Tests for file ingestion, including interrupted loads and reruns. Bad records are synthetic."""

import os
from datetime import date, datetime, timedelta
from itertools import permutations
from unittest.mock import patch

import pytest

from tests.support import (
    with_read_counter,
    collect_rows,
    get_shuffle_row_counts,
    stop_at_commit,
    table,
    write_files,
)
from wattledger.errors import DataQualityError
from wattledger.ingest import QUARANTINE, energy, scores, usage
from wattledger.ingest.arrivals import LOADED_FILES
from wattledger.operators.joins import BROADCAST_LIMIT_CONFIG_KEY
from wattledger.session import settings
from wattledger.sinks.store import Commit, ResultStore
from wattledger.sources.csv import open_file
from wattledger.sources.warehouse import SCHEMAS, Warehouse

OCTOBER = date(2025, 10, 1)
DECEMBER = date(2025, 12, 1)
SCORE_FILES = {
    "energy_score_data_10_25/chat.csv": "model,score\na/x,1\na/b/c,2\n",
    "energy_score_data_12_25/chat.csv": "score,model\n3,a/x\n4,a/y,extra\n",
    "energy_score_data_1_25/chat.csv": "model,score\nmisnamed/folder,9\n",
}
EXPORTS = {
    "usage/a.csv": "usage_id,Date,Model,requests\n1,2026-01-05,m,10\n2,junk,m,20\n",
    "usage/b.csv": "requests,Model,usage_id,Date\n11,m,1,2025-12-31\n5,m,x,\n1,2,3,4,5\n",
    "usage/c.csv": "usage_id,requests\n3,30\n3,31\n",
}


def upload_exports(folder) -> str:
    """Write the export files with modification times one day apart, starting on 1970-01-02."""
    root = write_files(folder, EXPORTS)
    for day, name in enumerate(EXPORTS, 1):
        os.utime(folder / name, (day * 86400, day * 86400))
    return root


def test_profile_counts_accepted_records_and_logs_rejected_count(
    open_store, tmp_path, caplog
):
    root = write_files(
        tmp_path, {"e.csv": 'a,A\n1,"x\ny"\n\n2\n1,2,3\n', "bare.csv": "a\n"}
    )
    assert collect_rows(energy.profile_file(open_store(), f"{root}/e.csv")) == [
        (0, "a", 2, 2),
        (1, "A", 2, 2),
    ]
    assert "1 over-long" in caplog.text
    assert collect_rows(energy.profile_file(open_store(), f"{root}/bare.csv")) == [
        (0, "a", 0, 1)
    ]


def test_reloading_energy_file_overwrites_table(open_store, tmp_path):
    path = (
        write_files(tmp_path, {"e.csv": "kwh,meter_id\n1.5,007\n3d,NA\n1,2,3\n"})
        + "/e.csv"
    )
    for _ in range(2):
        loaded = energy.load_energy_file(open_store(), path)
        assert collect_rows(loaded, "meter_id", "kwh", "site") == [
            (None, None, None),
            ("007", 1.5, None),
        ]
        assert collect_rows(open_store().read(QUARANTINE), "line_text") == [("1,2,3",)]


def test_load_catalogue_raises_on_invalid_records_only_in_strict_mode(
    open_store, tmp_path
):
    root = write_files(tmp_path / "in", SCORE_FILES)
    with pytest.raises(DataQualityError, match="chat.csv, line 3: several_slashes"):
        scores.load_catalogue(open_store(), root, OCTOBER, strict=True)
    catalogue = scores.load_catalogue(open_store(), root, OCTOBER)
    assert collect_rows(catalogue, "type", "company", "model_name", "score") == [
        ("chat", "a", "x", 1.0)
    ]


def test_reloading_month_overwrites_only_its_partition(open_store, tmp_path):
    root = write_files(tmp_path / "in", SCORE_FILES)
    history = scores.load_history(open_store(), root)
    assert collect_rows(history, "snapshot_month", "score") == [
        (OCTOBER, 1.0),
        (DECEMBER, 3.0),
    ]
    write_files(tmp_path / "in", dict.fromkeys(SCORE_FILES, "model,score\na/x,7\n"))
    history = scores.load_history(open_store(), root, [DECEMBER])
    assert collect_rows(history, "snapshot_month", "score") == [
        (OCTOBER, 1.0),
        (DECEMBER, 7.0),
    ]
    assert collect_rows(open_store().read(QUARANTINE), "reason") == [
        ("several_slashes",)
    ]


def test_reads_only_latest_snapshot(spark, tmp_path):
    root = write_files(tmp_path, SCORE_FILES)
    latest_df = scores.read_latest_snapshot(spark, root, date(2025, 11, 20))
    assert collect_rows(latest_df, "months_behind", "model") == [
        (1, "a/b/c"),
        (1, "a/x"),
    ]
    assert [path.split("/")[-2] for path in latest_df.inputFiles()] == [
        "energy_score_data_10_25"
    ]
    empty_df = scores.read_latest_snapshot(spark, root, date(2025, 9, 30))
    assert (empty_df.dtypes, collect_rows(empty_df)) == (latest_df.dtypes, [])


def test_exports_are_loaded_exactly_once_across_interrupted_runs(open_store, tmp_path):
    root = upload_exports(tmp_path / "in")
    first_batch = usage.load_new_exports(
        open_store(), root, uploaded_before=datetime(1970, 1, 3)
    )
    assert collect_rows(first_batch, "file_path", "month") == [
        ("usage/a.csv", None),
        ("usage/a.csv", date(2026, 1, 1)),
    ]
    with stop_at_commit(2):
        usage.load_new_exports(open_store(), root, files_per_commit=1)
    assert collect_rows(open_store().read(LOADED_FILES)) == [
        ("usage/a.csv",),
        ("usage/b.csv",),
    ]
    for _ in range(2):
        loaded = usage.load_new_exports(open_store(), root)
        assert collect_rows(loaded, "requests") == [
            (5,),
            (10,),
            (11,),
            (20,),
            (30,),
            (31,),
        ]
        assert collect_rows(open_store().read(QUARANTINE), "file_path", "line_id") == [
            ("usage/b.csv", 4)
        ]
    assert open_store().version == 3


@pytest.mark.parametrize(
    "order", list(permutations(EXPORTS))[::5], ids=["oldest first", "newest first"]
)
def test_upsert_is_idempotent_and_order_independent(spark, tmp_path, order):
    root = upload_exports(tmp_path / "in")
    store = ResultStore(spark)
    timestamps = {
        1: datetime(1970, 1, 1),
        2: datetime(1970, 1, 2),
        3: datetime(1970, 1, 4),
        2**40: datetime.max,
    }
    log_rows = [
        (usage_id, *[None] * 5, 0, *[None] * 3, ts)
        for usage_id, ts in timestamps.items()
    ]
    usage.initialize_history(store, table(spark, SCHEMAS["usage_log"], log_rows))
    unchanged_df = store.read(usage.USAGE_HISTORY).where(f"usage_id = {2**40}")
    with stop_at_commit():
        usage.upsert_exports(store, open_file(spark, f"{root}/{order[0]}"))
    assert set(collect_rows(store.read(usage.USAGE_HISTORY), "requests")) == {(0,)}
    for name in (*order, "usage/b.csv"):
        merged = usage.upsert_exports(store, open_file(spark, f"{root}/{name}"))
    assert collect_rows(merged, "usage_id", "requests") == [
        (1, 11),
        (2, 20),
        (3, 31),
        (2**40, 0),
    ]
    assert collect_rows(store.read(QUARANTINE), "reason") == [
        ("no_usage_id",),
        ("over_long",),
    ]
    assert unchanged_df.count() == 1


def test_upserting_recent_ids_rewrites_only_one_partition(spark, warehouse, tmp_path):
    store = ResultStore(spark)
    log_df = Warehouse(spark, warehouse("sf0.01")).table("usage_log")
    usage.initialize_history(store, log_df)
    max_id = log_df.groupBy().max("usage_id").first()[0]
    folders_before = set(store.folders(usage.USAGE_HISTORY))
    root = write_files(
        tmp_path, {"late.csv": f"usage_id,requests\n{max_id},1\n{max_id + 1},2\n"}
    )
    merged = usage.upsert_exports(store, open_file(spark, f"{root}/late.csv"))
    assert collect_rows(merged.where(f"usage_id >= {max_id}"), "requests") == [
        (1,),
        (2,),
    ]
    assert (
        len(folders_before) >= 16
        and len(folders_before - set(store.folders(usage.USAGE_HISTORY))) == 1
    )


def test_history_is_shuffled_once_per_write_without_hot_key_skew(spark, tmp_path):
    n_ids, store = 3000, ResultStore(spark)
    ids = [*range(n_ids), *[7] * n_ids]
    log_rows = [
        (usage_id, *[None] * 5, 0, *[None] * 3, datetime.min) for usage_id in ids
    ]
    root = write_files(
        tmp_path, {"late.csv": "usage_id,requests\n1,5\n1500,5\n2999,5\n"}
    )
    broadcast_disabled = settings(spark, {BROADCAST_LIMIT_CONFIG_KEY: 0})
    write_patch = patch.object(
        Commit, "_write", autospec=True, side_effect=Commit._write
    )
    with broadcast_disabled, write_patch as write_spy:
        usage.initialize_history(store, table(spark, SCHEMAS["usage_log"], log_rows))
        merged = usage.upsert_exports(store, open_file(spark, f"{root}/late.csv"))
    expected = [(n, 5 if n in (1, 1500, 2999) else 0) for n in range(n_ids)]
    assert collect_rows(merged, "usage_id", "requests") == expected
    initial_df, updated_df = (
        c.args[2] for c in write_spy.call_args_list if c.args[1] == usage.USAGE_HISTORY
    )
    for history in (initial_df, updated_df):
        assert n_ids <= sum(get_shuffle_row_counts(history)) < 1.1 * n_ids


def create_usage_log(spark, ids):
    """Create a usage log whose timestamp and request count increase with each row."""
    timestamps = (datetime(1960, 1, 1) + timedelta(seconds=n) for n in range(len(ids)))
    log_rows = [
        (ids[n], *[None] * 5, n, *[None] * 3, ts) for n, ts in enumerate(timestamps)
    ]
    return table(spark, SCHEMAS["usage_log"], log_rows)


@pytest.mark.parametrize(("n_hot", "n_scans"), [(0, 2), (4000, 3)])
def test_usage_log_is_scanned_twice_plus_once_for_hot_keys(spark, n_hot, n_scans):
    ids = [*range(3001), *[7] * n_hot]
    store = ResultStore(spark)
    log_df, rows_read = with_read_counter(create_usage_log(spark, ids))
    usage.initialize_history(store, log_df)
    assert rows_read.value == n_scans * len(ids)
    assert store.read(usage.USAGE_HISTORY).count() == 3001


def test_large_upsert_scans_history_twice(spark, tmp_path):
    store = ResultStore(spark)
    usage.initialize_history(store, create_usage_log(spark, range(1000)))
    history, rows_read = with_read_counter(store.read(usage.USAGE_HISTORY))
    root = write_files(tmp_path, {"late.csv": "usage_id,requests\n1,5\n1000,5\n"})
    broadcast_disabled = settings(spark, {BROADCAST_LIMIT_CONFIG_KEY: 0})
    with broadcast_disabled, patch.object(Commit, "read", return_value=history):
        merged = usage.upsert_exports(store, open_file(spark, f"{root}/late.csv"))
    assert (rows_read.value, merged.count()) == (2000, 1001)


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [None, None],
        [5, 5, 5],
        [None, -(2**63), *range(-50, 500), *range(100), 2**63 - 1, None],
        [*range(2**62, 2**62 + 500)] * 2,
    ],
    ids=[
        "empty",
        "only nulls",
        "one id",
        "nulls and extremes",
        "too close for a double",
    ],
)
def test_initialize_history_keeps_latest_record_per_id(spark, ids):
    store = ResultStore(spark)
    usage.initialize_history(store, create_usage_log(spark, ids))
    expected = {usage_id: n for n, usage_id in enumerate(ids)}
    actual = collect_rows(store.read(usage.USAGE_HISTORY), "usage_id", "requests")
    assert (dict(actual), len(actual)) == (expected, len(expected))


def test_sparse_ids_in_same_block_share_output_files(spark, tmp_path):
    store = ResultStore(spark)
    usage.initialize_history(store, create_usage_log(spark, []))
    ids = [
        series * 2**40 + block * 2**10 for series in range(100) for block in range(50)
    ]
    root = write_files(tmp_path, {"late.csv": "\n".join(["usage_id", *map(str, ids)])})
    with settings(spark, {BROADCAST_LIMIT_CONFIG_KEY: 0}):
        merged = usage.upsert_exports(store, open_file(spark, f"{root}/late.csv"))
    assert collect_rows(merged, "usage_id") == [(usage_id,) for usage_id in ids]
    assert len(merged.inputFiles()) <= 50 + spark.sparkContext.defaultParallelism


def test_catalogue_and_archive_can_preserve_all_source_columns(open_store, tmp_path):
    extra_files = {
        "energy_score_data_12_25/asr.csv": "model,gpu.wh,open,company\na/z,2,TRUE,Acme\n"
    }
    root = write_files(tmp_path / "in", SCORE_FILES | extra_files)
    catalogue = scores.load_catalogue(open_store(), root, DECEMBER, all_columns=True)
    assert collect_rows(catalogue, "company", "gpu.wh", "open") == [
        ("a", None, None),
        ("a", 2, True),
    ]
    assert collect_rows(scores.archive_scores(open_store(), root)) == [
        (OCTOBER, "chat", "a/x", "score", "bigint", 1.0, None),
        (DECEMBER, "asr", "a/z", "company", "string", None, "Acme"),
        (DECEMBER, "asr", "a/z", "gpu.wh", "bigint", 2.0, None),
        (DECEMBER, "asr", "a/z", "open", "boolean", None, "true"),
        (DECEMBER, "chat", "a/x", "score", "bigint", 3.0, None),
    ]
    assert collect_rows(open_store().read(QUARANTINE), "reason") == [
        ("over_long",),
        ("several_slashes",),
    ]
    scores.archive_scores(open_store(), root, [OCTOBER])
    assert collect_rows(
        open_store().read(scores.SCORE_ARCHIVE), "model_name", "score"
    ) == [("x", 1)]


def test_export_dates_must_match_supported_formats_exactly(spark, tmp_path, caplog):
    valid_dates = [
        "2026-03-01",
        "09/03/2026",
        "2026-03-08 02:30",
        "2026-03-31T23:59:59.999Z",
    ]
    invalid_dates = [
        "2026-03-05t10:00",
        "2026-03-05 10:00:00.5",
        "2026-03-05 24:00",
        "31/02/2026",
    ]
    files = {
        "usage/a.csv": "\n".join(["Date", *valid_dates, *invalid_dates]),
        "usage/b.csv": "Model\n",
    }
    root = write_files(tmp_path, files)
    check_results = usage.check_export_dates(spark, root, as_of=date(2026, 3, 15))
    assert collect_rows(check_results) == [
        ("usage/a.csv", 8, 4, 3, 4, False, date(2026, 3, 9)),
        ("usage/b.csv", 0, 0, 0, 0, True, None),
    ]
    assert "usage/b.csv" in caplog.text
