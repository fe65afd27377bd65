"""Check that streaming matches batch results regardless of arrival order, batching or restarts."""

import random
from datetime import date, datetime, timedelta
from unittest.mock import patch

import pytest

from tests.awkward import generate_edge_case_tables, write_table
from tests.support import assert_matches_sql, collect_rows, stop_at_commit, write_files
from wattledger.errors import InputError
from wattledger.ingest import QUARANTINE
from wattledger.ingest.scores import SCORE_HISTORY, load_history
from wattledger.registry import discover_queries
from wattledger.session import settings
from wattledger.sinks.store import Commit, ResultStore
from wattledger.sources.warehouse import Warehouse
from wattledger.specs import load_spec_sql
from wattledger.streaming import meters, queries
from wattledger.streaming.score_files import ingest_new_uploads
from wattledger.streaming.usage import ACCEPTED_VERSIONS

STREAMING_QUERIES = discover_queries(queries)
STREAMING_TABLES = ("usage_log", "energy_readings")


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_stream_matches_spec_with_out_of_order_batches_and_restarts(
    spark, tmp_path, name
):
    query = STREAMING_QUERIES[name]
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    tables = generate_edge_case_tables(seed=2)
    for table in tables.keys() - STREAMING_TABLES:
        write_table(data_dir / f"{table}.parquet", table, tables[table])

    def write_batch(part: int) -> None:
        for table in STREAMING_TABLES:
            write_table(
                data_dir / f"{table}.parquet/{part}.parquet",
                table,
                tables[table][part::3],
            )

    def run_stream():
        return query(spark, str(data_dir), output_dir=str(output_dir))

    write_batch(0)
    assert_matches_sql(run_stream(), load_spec_sql(query), str(data_dir))
    write_batch(1)
    with stop_at_commit():
        run_stream()
    with stop_at_commit(after_publishing=True):
        run_stream()
    write_batch(2)
    assert_matches_sql(run_stream(), load_spec_sql(query), str(data_dir))
    assert_matches_sql(run_stream(), load_spec_sql(query), str(data_dir))


def test_summary_stream_limits_state_partitions_and_preserves_session_conf(
    spark, warehouse, tmp_path
):
    with settings(spark, {"spark.sql.shuffle.partitions": 200}):
        queries.stream_freshness_monitor(spark, warehouse("awkward"), str(tmp_path))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    assert len(list(tmp_path.glob("_checkpoint/state/0/[0-9]*"))) == 4


def test_stream_fails_to_resume_without_checkpoint(spark, warehouse, open_store):
    with open_store().commit() as commit:
        commit.progress["batch_id"] = 7
    with pytest.raises(InputError, match="_checkpoint is gone"):
        queries.stream_meter_uptime(spark, warehouse("awkward"), open_store().path)


def test_late_reading_merges_uptime_intervals_in_running_stream(
    spark, open_store, tmp_path
):
    start = datetime(2025, 3, 8)
    gap = timedelta(hours=36)
    data_dir = tmp_path / "data [1]"

    def write_reading(reading_id: int, read_at: datetime) -> None:
        path = data_dir / f"energy_readings.parquet/{reading_id}.parquet"
        write_table(
            tmp_path / "draft",
            "energy_readings",
            [(reading_id, 1, None, read_at, 1.0, None, None)],
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "draft").rename(path)

    write_reading(1, start)
    write_reading(2, start + 2 * gap)
    store = open_store()
    readings = Warehouse(spark, str(data_dir)).stream("energy_readings")
    stream = meters.start_uptime(readings, store, every="100 milliseconds")
    try:
        stream.processAllAvailable()
        assert store.read(meters.UPTIME_INTERVALS).count() == 2
        write_reading(3, start + gap)
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert collect_rows(store.read(meters.UPTIME_INTERVALS)) == [
        (1, start, start + 2 * gap, 3, 3.0)
    ]


def test_backlog_is_processed_in_bounded_micro_batches(spark, open_store, tmp_path):
    readings = generate_edge_case_tables(seed=3)["energy_readings"]
    random.Random(0).shuffle(readings)
    for part in range(3):
        path = tmp_path / f"energy_readings.parquet/{part}.parquet"
        write_table(path, "energy_readings", readings[part::3])
    store = open_store()
    stream_df = Warehouse(spark, str(tmp_path)).stream(
        "energy_readings", max_batch_bytes=1
    )
    meters.start_uptime(stream_df, store).awaitTermination()
    assert store.progress["batch_id"] == 2
    n_readings = sum(
        n for (n,) in collect_rows(store.read(meters.UPTIME_INTERVALS), "n_readings")
    )
    assert n_readings == len({row[0] for row in readings if row[3]})


def test_score_files_are_ingested_once_and_late_older_snapshot_is_not_current(
    open_store, tmp_path
):
    january = date(2026, 1, 1)
    february = date(2026, 2, 1)
    landing_dir = tmp_path / "in"
    initial_files = {
        "energy_score_data_02_26/chat [b].csv": "score,model\n2,a/x\n0,a/b/c\n1,a/y,extra\n",
        "energy_score_data_02_26/speech.csv": "score\n4\n",
        "energy_score_data_02_26/energy_score_data_03_26/nested.csv": "model\na/x\n",
        "energy_score_data_26_02/misnamed.csv": "model\na/x\n",
    }
    root = write_files(landing_dir, initial_files)
    expected = [
        (february, "chat [b]", 2, 2, 2.0, True),
        (february, "speech", 1, 0, 4.0, True),
    ]
    assert collect_rows(ingest_new_uploads(open_store(), root)) == expected

    write_files(
        landing_dir, {"energy_score_data_01_26/chat [b].csv": "model,score\na/x,3\n"}
    )
    with stop_at_commit(after_publishing=True):
        ingest_new_uploads(open_store(), root)
    assert collect_rows(ingest_new_uploads(open_store(), root)) == [
        (january, "chat [b]", 1, 1, 3.0, False),
        *expected,
    ]
    assert open_store().read(SCORE_HISTORY).count() == 4
    assert collect_rows(open_store().read(QUARANTINE), "line_text") == [
        ("1,a/y,extra",)
    ]


def test_underscore_prefixed_file_ingestion_matches_batch_load(
    spark, open_store, tmp_path
):
    root = write_files(
        tmp_path / "in", {"energy_score_data_02_26/chat.csv": "model\na/x\n"}
    )
    ingest_new_uploads(open_store(), root)
    write_files(tmp_path / "in", {"energy_score_data_02_26/_NA.csv": "model\na/y\n"})
    assert collect_rows(ingest_new_uploads(open_store(), root), "type") == [
        ("_NA",),
        ("chat",),
    ]
    streamed = open_store().read(SCORE_HISTORY)
    batch_loaded = load_history(ResultStore(spark), root)
    assert collect_rows(streamed, "type", "model") == collect_rows(
        batch_loaded, "type", "model"
    )


def test_recent_ids_read_one_accepted_versions_partition(
    spark, warehouse, open_store, tmp_path
):
    usage = Warehouse(spark, warehouse("sf0.01")).table("usage_log")
    usage_path = f"{tmp_path}/usage_log.parquet"
    usage.write.parquet(usage_path)
    totals = collect_rows(
        queries.stream_corrected_totals(spark, str(tmp_path), open_store().path)
    )
    usage.orderBy(usage.usage_id.desc()).limit(1).write.parquet(
        usage_path, mode="append"
    )
    with patch.object(
        Commit, "read", autospec=True, side_effect=Commit.read
    ) as read_spy:
        rerun_totals = queries.stream_corrected_totals(
            spark, str(tmp_path), open_store().path
        )
    assert collect_rows(rerun_totals) == totals
    (partitions,) = (
        call.args[2]
        for call in read_spy.call_args_list
        if call.args[1] == ACCEPTED_VERSIONS
    )
    assert len(partitions) == 1 and len(open_store().folders(ACCEPTED_VERSIONS)) >= 16
