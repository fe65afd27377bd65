"""Tests for the join, update, reshape, profiling and ranking operators."""

import math
import statistics
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import get_final_plan, sort_rows, collect_rows, table
from wattledger.errors import DataQualityError, InputError
from wattledger.operators import profile, ranking
from wattledger.operators.joins import BROADCAST_LIMIT_CONFIG_KEY, enrich, lookup_join
from wattledger.operators.reshape import split_columns, union_by_name
from wattledger.operators.updates import apply_rules, update_where
from wattledger.scratch import materialize
from wattledger.session import settings

KEYS = st.lists(st.sampled_from(["a", "A", "", None]), max_size=12)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_CONFIG_KEY: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.mark.parametrize("limits", [{}, NO_BROADCAST_CONF], ids=["broadcast", "salted"])
@pytest.mark.parametrize("match_nulls", [True, False])
@given(left=KEYS, right=KEYS)
def test_enrich_follows_left_join_semantics(spark, limits, match_nulls, left, right):
    left, right = [*left, None, None], [*right, None, None, None]
    expected = []
    for i, key in enumerate(left):
        can_match = match_nulls or key is not None
        matches = [
            (j, right_key)
            for j, right_key in enumerate(right)
            if right_key == key and can_match
        ]
        expected += [(i, key, *match) for match in matches or [(None, None)]]
    with settings(spark, limits):
        left_df = table(spark, "i int, key string", enumerate(left))
        right_df = table(spark, "j int, key string", enumerate(right))
        assert collect_rows(
            enrich(left_df, right_df, "key", "key", match_nulls)
        ) == sort_rows(expected)


def test_enrich_suffixes_overlapping_columns_and_keeps_case_variants(spark):
    left = table(spark, "Model string, note string, `a.b` int", [("m", "left", 1)])
    right = table(
        spark, "name string, model string, note string", [("m", "c/m", "right")]
    )
    joined = enrich(left, right, "Model", "name")
    assert joined.columns == ["Model", "note_x", "a.b", "name", "model_y", "note_y"]
    assert collect_rows(joined) == [("m", "left", 1, "m", "c/m", "right")]


def test_lookup_is_broadcast_only_when_measured_size_is_within_limit(spark):
    facts = spark.range(4000).withColumn("key", (F.col("id") > 3990).cast("long"))
    lookup = spark.range(10).select(
        F.col("id").alias("key"), F.repeat(F.lit("x"), 1000).alias("pad")
    )
    with settings(spark, NO_BROADCAST_CONF | {BROADCAST_LIMIT_CONFIG_KEY: 20_000}):
        assert "BroadcastHashJoin" in get_final_plan(lookup_join(facts, lookup, "key"))
    with settings(
        spark,
        NO_BROADCAST_CONF | NO_COALESCE_CONF | {BROADCAST_LIMIT_CONFIG_KEY: 5_000},
    ):
        joined = lookup_join(facts, lookup, "key", salt="id")
        joined = joined.withColumn("task", F.spark_partition_id())
        assert "Broadcast" not in get_final_plan(joined)
        assert max(Counter(collect_rows(joined, "task")).values()) < 4000 / 3


@pytest.mark.parametrize("salt", [None, "id"])
def test_salting_distributes_skewed_key_even_with_duplicate_rows(spark, salt):
    hot_key = F.lit("hot").alias("model")
    facts = spark.range(4000, numPartitions=16).select(
        hot_key, *([salt] if salt else [])
    )
    with settings(
        spark, NO_BROADCAST_CONF | NO_COALESCE_CONF | {BROADCAST_LIMIT_CONFIG_KEY: 0}
    ):
        joined = lookup_join(
            materialize(facts), spark.range(1).select(hot_key), "model", salt=salt
        )
        assert (
            max(Counter(collect_rows(joined.select(F.spark_partition_id()))).values())
            < 4000 / 2
        )


def test_update_where_preserves_unmatched_rows_and_defaults_new_columns_to_null(spark):
    df = table(
        spark, "model string, Task string", [("a", "old"), ("A", "old"), (None, "old")]
    )
    updated = update_where(
        df, F.col("model") == "a", {"task": "new", "url": F.upper("model")}
    )
    assert updated.columns == ["model", "Task", "url"]
    assert collect_rows(updated) == [
        (None, "old", None),
        ("A", "old", None),
        ("a", "new", "A"),
    ]


def test_apply_rules_ignores_null_values_and_is_idempotent(spark):
    usage = table(
        spark,
        "n int, Model string, task string",
        [(i, m, "own") for i, m in enumerate("aabA")],
    )
    rules = table(
        spark,
        "model string, task string, url string",
        [("a", "T", "u"), ("b", None, "v")],
    )
    updated = apply_rules(usage, rules, "model")
    assert updated.columns == ["n", "Model", "task", "url"]
    assert collect_rows(updated) == [
        (0, "a", "T", "u"),
        (1, "a", "T", "u"),
        (2, "b", "own", "v"),
        (3, "A", "own", None),
    ]
    assert collect_rows(apply_rules(updated, rules, "model")) == collect_rows(updated)


def test_apply_rules_rejects_duplicate_rule_keys(spark):
    rules = table(
        spark, "model string, task string", [("a", "x"), ("b", "x"), ("b", "y")]
    )
    with pytest.raises(DataQualityError, match="'b'"):
        apply_rules(rules.select("model"), rules, "model")


def test_union_aligns_columns_keeps_duplicates_and_coerces_types(spark):
    first = table(spark, "id bigint, n int, x int", [(1, 1, 1), (1, 1, 1)])
    second = table(
        spark, "x double, extra boolean, n bigint, id string", [(0.5, True, 2, "m-2")]
    )
    unioned = union_by_name([first, second])
    assert dict(unioned.dtypes) == {
        "id": "string",
        "n": "bigint",
        "x": "double",
        "extra": "boolean",
    }
    assert collect_rows(unioned) == [
        ("1", 1, 1.0, None),
        ("1", 1, 1.0, None),
        ("m-2", 2, 0.5, True),
    ]
    with pytest.raises(InputError):
        union_by_name([])


def test_split_columns_pads_missing_parts_and_fails_on_extra_parts(spark):
    df = table(spark, "text string", [("a.b",), ("a",), ("a.",), (None,)])
    expected = [(None, None), ("a", None), ("a", ""), ("a", "b")]
    assert (
        collect_rows(split_columns(df, "text", ".", ["x", "y"]), "x", "y") == expected
    )
    with pytest.raises(Exception, match="more than 2 parts in: a/b/c"):
        split_columns(
            table(spark, "text string", [("a/b/c",)]), "text", "/", ["x", "y"]
        ).collect()


def test_shape_columns_and_profile(spark):
    df = table(spark, "b int, `a.x` string", [(1, None)] * 3)
    assert collect_rows(profile.shape(df)) == [(3, 2)]
    assert collect_rows(profile.list_columns(df)) == [(0, "b"), (1, "a.x")]
    assert collect_rows(profile.profile(df.limit(0))) == [
        (0, "b", 0, 2),
        (1, "a.x", 0, 2),
    ]


def test_check_any_row_matches_is_false_for_empty_input_and_nulls(spark):
    for rows, expected in (([], False), ([(None,)], False), ([(None,), (1,)], True)):
        result = profile.check_any_row_matches(
            table(spark, "n int", rows), positive=F.col("n") > 0
        )
        assert collect_rows(result) == [(expected,)]


def test_column_profile_scales_scan_and_aggregation_parallelism(
    spark, tmp_path, monkeypatch
):
    sc = spark.sparkContext
    path = str(tmp_path / "ids")
    n_tasks = 5 * max(sc.defaultParallelism, 8)
    n_rows = 100 * n_tasks
    monkeypatch.setattr(profile, "CELLS_PER_TASK", 100)
    spark.range(n_rows, numPartitions=1).write.parquet(path)
    small_partition_conf = {
        "spark.sql.files.openCostInBytes": 1,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
    }
    with settings(spark, small_partition_conf):
        ids = spark.read.parquet(path)
        original_conf = spark.conf.getAll
        sc.setLocalProperty("spark.jobGroup.id", path)
        try:
            assert collect_rows(profile.profile_columns(ids)) == [
                (0, "id", n_rows, 0, n_rows, 1, None)
            ]
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert spark.conf.getAll == original_conf
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(path))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert sum(s.numTasks >= n_tasks for s in stages if s and s.numCompletedTasks) == 2


def test_column_profile_supports_any_flat_schema(spark):
    rows = [
        (math.nan, True, "😀é", None),
        (math.nan, None, "", None),
        (1.0, True, None, None),
    ]
    df = table(spark, "x double, `is ok` boolean, count string, nothing string", rows)
    assert collect_rows(profile.profile_columns(df)) == [
        (0, "x", 3, 0, 2, 2, None),
        (1, "is ok", 3, 1, 1, 2, None),
        (2, "count", 3, 1, 2, 1, 2),
        (3, "nothing", 3, 3, 0, 0, None),
    ]


def test_infer_types(spark):
    schema = "gaps string, mixed string, flags string, words string, units string, none string"
    rows = [
        ("1", "1", "True", "yes", "1d", "NA"),
        ("NA", "2.5", "false", "no", "2f", ""),
    ]
    typed = profile.infer_types(table(spark, schema, rows))
    dtypes = [dtype for _, dtype in typed.dtypes]
    assert dtypes == ["bigint", "double", "boolean", "string", "string", "double"]
    assert collect_rows(typed) == [
        (None, 2.5, False, "no", "2f", None),
        (1, 1.0, True, "yes", "1d", None),
    ]


@given(
    st.lists(
        st.tuples(st.sampled_from("aaab"), st.integers(0, 25)), min_size=40, max_size=90
    )
)
def test_ranks_medians_and_running_minima_are_correct_across_partitions(spark, values):
    groups = {key: [v for k, v in values if k == key] for key, _ in values}
    df = table(spark, "key string, value int", values)
    with settings(spark, NO_COALESCE_CONF):
        ranks = collect_rows(
            ranking.compute_distribution(df, ["key"], "value"),
            "key",
            "value",
            "n_below",
            "n_total",
        )
        medians = collect_rows(ranking.exact_median(df, ["key"], "value"))
        costs = df.distinct().withColumn("cost", F.col("value") * 7 % 11)
        minima = collect_rows(
            ranking.running_min(costs, ["key"], F.desc("value"), "cost", "least")
        )
    assert ranks == sorted(
        {(k, v, sum(o < v for o in groups[k]), len(groups[k])) for k, v in values}
    )
    assert medians == sorted(
        (key, statistics.median(group)) for key, group in groups.items()
    )
    assert minima == sorted(
        {
            (k, v, v * 7 % 11, min(o * 7 % 11 for o in groups[k] if o >= v))
            for k, v in values
        }
    )
