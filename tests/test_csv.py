"""Tests for reading CSV files from storage. Malformed inputs are synthetic."""

import csv
import io
import random
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import get_final_plan, collect_rows, write_files
from wattledger.errors import DataQualityError, InputError
from wattledger.functions.csv_text import MISSING_TOKENS
from wattledger.ingest.energy import load_energy_file
from wattledger.session import settings
from wattledger.sources.csv import open_file, read_csv, read_csv_folder
from wattledger.sources.records import LINE_ID
from wattledger.sources.snapshots import (
    find_latest_snapshot,
    list_snapshots,
    read_snapshot,
)

SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": 64}


@pytest.fixture(params=[{}, SMALL_SPLITS_CONF], ids=["whole", "in splits"])
def read(spark, tmp_path_factory, request):
    """Yield a helper that writes CSV text to a file and reads it in one or many input splits."""

    def read_text(text: str, reader=read_csv):
        root = write_files(tmp_path_factory.mktemp("csv"), {"a [1]+b.csv": text})
        return reader(spark, f"{root}/a [1]+b.csv")

    with settings(spark, request.param):
        yield read_text


def collect_ordered_records(source) -> list[list]:
    """Collect all records, accepted or rejected, from a three-column file in line order."""
    return [
        list(row[1:])
        for row in collect_rows(source.records().table, LINE_ID, "a", "b", "c")
    ]


def test_handles_bom_crlf_blank_lines_and_short_records(read):
    df = read('\ufeffn,text\r\n1,"x\r\ny"\r\n\r\n   \r\n2\r\n3, a\\ ')
    assert df.dtypes == [("n", "bigint"), ("text", "string")]
    assert collect_rows(df) == [(1, "x\r\ny"), (2, None), (3, " a\\ ")]


def test_quoted_and_unquoted_missing_tokens_parse_as_null(read):
    text = "a,b\n" + "".join(f'{token},"{token}"\n' for token in MISSING_TOKENS)
    assert collect_rows(read(text + "na,1\n")) == [(None, None)] * len(
        MISSING_TOKENS
    ) + [("na", 1)]


def test_record_with_trailing_comma_is_rejected_as_over_long(read):
    with pytest.raises(DataQualityError, match="line 3: over_long"):
        read("a,b\n1,2\n3,4,\n")
    rejected = read('a,b\n1,"2,\n"\n3,4,\n', open_file).records().rejected
    assert collect_rows(rejected, "line_id", "line_text", "reason") == [
        (4, "3,4,", "over_long")
    ]


def test_unclosed_quote_raises(read):
    with pytest.raises(Exception, match="not properly closed"):
        read('a,b\n1,"open\n' + "2,x\n" * 50)


def test_parses_multiline_header_after_blank_lines(read):
    df = read('\n  \nn,"two\nlines",5"\n1,2,3\n')
    assert (df.columns, collect_rows(df)) == (["n", "two\nlines", '5"'], [(1, 2, 3)])


def test_handles_duplicate_empty_and_dotted_column_names(read):
    df = read("Model,model,,a.b,Model\n1,2,3,4,5\n")
    assert df.columns == ["Model", "model_c1", "_c2", "a.b", "Model.1"]
    assert collect_rows(df) == [(1, 2, 3, 4, 5)]


@given(
    st.lists(
        st.lists(st.text('",\n\r\\ x😀', max_size=9), min_size=3, max_size=3),
        min_size=30,
    )
)
def test_csv_writer_output_round_trips(read, records):
    records = [*records, ["x", "line\n" * 60, "x"]]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["a", "b", "c"], *records])
    expected = [[value or None for value in record] for record in records]
    assert collect_ordered_records(read(buffer.getvalue(), open_file)) == expected


@pytest.mark.parametrize("seed", range(3))
def test_unescaped_quotes_do_not_shift_record_boundaries(read, seed):
    rng = random.Random(seed)
    fields = [
        '5" disk',
        'a""b',
        '"x\n5"" y\n"',
        '"\n"',
        '","',
        "plain",
        '"\n,""\n"',
        'end"',
        '",x"',
    ]
    text = "a,b,c\n" + "".join(
        ",".join(rng.choices(fields, k=3)) + "\n" for _ in range(60)
    )
    assert (
        collect_ordered_records(read(text, open_file))
        == list(csv.reader(io.StringIO(text)))[1:]
    )


def test_large_file_is_read_in_parallel_without_shuffle(spark, tmp_path):
    path = (
        write_files(tmp_path, {"big.csv": "a,b\n" + '1,"x\ny\nz"\n2,z\n' * 100})
        + "/big.csv"
    )
    with settings(spark, SMALL_SPLITS_CONF):
        records = open_file(spark, path).records().accepted
        assert records.select(F.spark_partition_id()).distinct().count() > 10
        plan = get_final_plan(records)
    assert plan.count("FileScan text") == 1 and "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("split_bytes", [7, 2**20])
@pytest.mark.parametrize(
    "text",
    ['1,"runaway\n2,"x"\n3,"y\nz"\n', '1,"runaway\n3,"y\nz"\n', '1,"x\ny" z\n2,w\n'],
)
def test_improperly_closed_quote_raises_at_any_split_size(
    spark, tmp_path, text, split_bytes
):
    path = write_files(tmp_path, {"bad.csv": f"a,b\n{text}"}) + "/bad.csv"
    split_conf = {"spark.sql.files.maxPartitionBytes": split_bytes}
    with settings(spark, split_conf), pytest.raises(
        Exception, match="not properly closed"
    ):
        read_csv(spark, path)


def test_rejects_cr_only_line_endings(read):
    with pytest.raises(InputError, match="end in CR"):
        read("a,b\r1,2\r3,4\r")


@pytest.mark.parametrize(
    ("field", "n_scans"), [('"x"', 2), ('"x\ny"', 2), ('"x\ny\nz"', 3)]
)
def test_load_scans_file_twice_plus_once_for_fields_over_two_lines(
    spark, open_store, tmp_path, field, n_scans
):
    text = f"site,unused\n1,{field}\n1,2,3\n" + f"2,{'x' * 2000}\n" * 1500
    path = write_files(tmp_path, {"energy.csv": text}) + "/energy.csv"
    get_fs_stats = (
        spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics
    )
    bytes_before = sum(stats.getBytesRead() for stats in get_fs_stats())
    load_energy_file(open_store(), path)
    bytes_read = sum(stats.getBytesRead() for stats in get_fs_stats()) - bytes_before
    assert round(bytes_read / len(text)) == n_scans


def test_input_splits_are_stable_when_parallelism_changes_between_passes(
    spark, tmp_path
):
    text = "a,b,c\n" + "".join(f'{n},"x\n{n},2,3\nz",c\n{n},b,c\n' for n in range(200))
    path = write_files(tmp_path, {"big.csv": text}) + "/big.csv"
    with settings(spark, {"spark.sql.files.openCostInBytes": 1}):
        source = open_file(spark, path)
        n_splits = spark.read.text(path).rdd.getNumPartitions()
        with settings(spark, {"spark.sql.leafNodeDefaultParallelism": 3 * n_splits}):
            assert spark.read.text(path).rdd.getNumPartitions() > n_splits
            assert (
                collect_ordered_records(source)
                == list(csv.reader(io.StringIO(text)))[1:]
            )
    assert source.lines.sparkSession is spark


def test_missing_and_empty_inputs_raise_descriptive_errors(spark, tmp_path):
    root = write_files(tmp_path, {"empty.txt": ""})
    with pytest.raises(InputError, match="no file at .*absent.csv"):
        read_csv(spark, f"{root}/absent.csv")
    with pytest.raises(InputError, match="empty.txt is empty"):
        read_csv(spark, f"{root}/empty.txt")
    with pytest.raises(InputError, match="no CSV file in"):
        read_csv_folder(spark, root)


def test_read_csv_folder_unions_by_name_and_tags_rows_with_literal_file_stem(
    spark, tmp_path
):
    files = {
        "a (1)+x%20.v2.csv": "model,score,type\nm,1,own\n",
        "_NA.csv": "score,stars,model\n2.5,4,n\n",
        "2026.csv": "model\no\n",
        "header.csv": "model\n",
        "empty.csv": "",
        **dict.fromkeys(
            [".hidden.csv", "upper.CSV", "x.csv.bak", "sub.csv/x.csv"], "model\nno\n"
        ),
    }
    df = read_csv_folder(spark, write_files(tmp_path / "in [1]", files))
    assert df.columns == ["model", "score", "stars", "type"]
    assert collect_rows(df) == [
        ("m", 1.0, None, "a (1)+x%20.v2"),
        ("n", 2.5, 4, "_NA"),
        ("o", None, None, "2026"),
    ]


def test_snapshots_are_resolved_chronologically_not_lexicographically(spark, tmp_path):
    months = ["12_24", "01_25", "03_25", "13_25", "2_25", "01_25 (copy)"]
    files = {
        f"energy_score_data_{month}/a.csv": f"model\n{month}\n" for month in months
    }
    root = write_files(tmp_path, files | {"energy_score_data_02_25/readme.txt": "x"})
    assert list_snapshots(spark, root) == [
        date(2024, 12, 1),
        *(date(2025, m, 1) for m in (1, 2, 3)),
    ]
    assert find_latest_snapshot(spark, root, date(2025, 2, 20)) == date(2025, 1, 1)
    assert find_latest_snapshot(spark, root, date(2024, 11, 30)) is None
    assert collect_rows(read_snapshot(spark, root, date(2025, 3, 9))) == [
        ("03_25", "a")
    ]
