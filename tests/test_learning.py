"""Tests for the machine learning jobs, evaluated on held-out data."""

import math
import random
from datetime import date, datetime, timedelta
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows, collect_sql_rows, table
from wattledger.learning import (
    anomalies,
    forecast,
    rule_drafts,
    score_prediction,
    segments,
)
from wattledger.learning.task_classifier import classify_aliases
from wattledger.period import TRAINING_END, TRAINING_START, SNAPSHOT
from wattledger.plans.aliases.rules import AliasRules
from wattledger.plans.benchmark.snapshot import load_snapshot, split_models
from wattledger.plans.energy.pricing import load_usage_with_energy
from wattledger.registry import QUERIES
from wattledger.sources.warehouse import SCHEMAS, Warehouse


@pytest.fixture
def data(spark, warehouse):
    return Warehouse(spark, warehouse("sf0.01"))


def test_predicted_scores_outperform_task_median_baseline(spark, data):
    scored_pdf = (
        QUERIES["unscored_model_prediction"](spark, data.location).toPandas().dropna()
    )
    medians = scored_pdf.groupby("task").known_score.transform("median")
    model_error, baseline_error = (
        np.log(pred / scored_pdf.known_score).abs().mean()
        for pred in (scored_pdf.predicted_score, medians)
    )
    assert len(scored_pdf) > 200 and model_error < 0.4 * baseline_error


def test_edge_case_model_cards_get_finite_positive_predictions(spark, warehouse):
    result = collect_rows(
        QUERIES["unscored_model_prediction"](spark, warehouse("awkward"))
    )
    known_scores_sql = f"""SELECT c.model, task, avg(score) FROM model_cards c
        LEFT JOIN snapshot s ON usable AND s.model = c.model
            AND score_type = translate(task, '{ascii_uppercase}', '{ascii_lowercase}')
        WHERE task IS NOT NULL AND isfinite(params_b) AND params_b > 0 GROUP BY 1, 2"""
    assert_same_rows(
        [row[:3] for row in result],
        collect_sql_rows(known_scores_sql, warehouse("awkward")),
    )
    n_known = sum(row[2] is not None for row in result)
    assert all(
        0 < row[3] < math.inf if n_known >= 10 else row[3] is None for row in result
    )


def test_score_prediction_has_no_target_leakage(data):
    cards = data.table("model_cards")
    snapshot = load_snapshot(data, SNAPSHOT)
    before = (
        score_prediction.predict_scores(cards, snapshot)
        .dropna()
        .orderBy("model")
        .first()
    )
    is_target_model = F.col("model") == before.model
    inflated_df = snapshot.withColumn(
        "score", F.when(is_target_model, 1e9).otherwise(F.col("score"))
    )
    after = (
        score_prediction.predict_scores(cards, inflated_df)
        .where(is_target_model)
        .first()
    )
    assert after.known_score == 1e9
    assert after.predicted_score == pytest.approx(before.predicted_score, rel=1e-12)


@pytest.mark.parametrize(
    ("n_known", "prediction"), [(9, None), (10, pytest.approx(3.0))]
)
def test_prediction_requires_ten_labels_and_handles_constant_features(
    spark, n_known, prediction
):
    cards = [(f"a/{i}", None, "Chat", 7.0, None) for i in range(n_known)]
    cards = table(
        spark, SCHEMAS["model_cards"], [*cards, ("a/new", None, "Other", 1e300, -4)]
    )
    scores = [(f"a/{i}", "chat", 3.0) for i in range(n_known)]
    scores = table(spark, "model string, score_type string, score double", scores)
    predicted = collect_rows(
        score_prediction.predict_scores(cards, scores), "predicted_score"
    )
    assert predicted == [(prediction,)] * (n_known + 1)


def test_predicted_tasks_match_held_out_rules(spark, data):
    predictions = collect_rows(QUERIES["alias_task_classifier"](spark, data.location))
    usage_counts_sql = """SELECT model, count(*), any_value(rules.task) FROM usage_log LEFT JOIN rules
        USING (model) WHERE model IS NOT NULL GROUP BY 1"""
    assert [row[:3] for row in predictions] == collect_sql_rows(
        usage_counts_sql, data.location
    )
    assert (
        np.mean([predicted == task for _, _, task, predicted in predictions if task])
        > 0.9
    )


def test_classifier_ignores_case_and_falls_back_to_majority_class(spark):
    training_rows = [
        ("a/foo-chat", "Chat"),
        ("a/bar-chat", "Chat"),
        ("a/embedder", "Embed"),
        ("a/x", None),
    ]
    cards = table(spark, "model string, task string", training_rows)
    expected = {"": "Chat", "未知": "Chat", "my_embed": "Embed", "MY_EMBED": "Embed"}
    aliases = table(spark, "model string", ((alias,) for alias in expected))
    assert dict(collect_rows(classify_aliases(aliases, cards))) == expected
    unlabelled_df = cards.where("task IS NULL")
    assert dict(
        collect_rows(classify_aliases(aliases, unlabelled_df))
    ) == dict.fromkeys(expected)


@pytest.mark.parametrize(
    ("size", "allowed"), [("awkward", None), ("sf0.01", 0.9), ("sf0.1", 0.7)]
)
def test_forecast_outperforms_trailing_four_week_mean(spark, warehouse, size, allowed):
    daily_energy_sql = (
        "SELECT site, day, coalesce(sum(wh), 0) FROM current_usage GROUP BY 1, 2"
    )
    energy = {
        (site, day): wh
        for site, day, wh in collect_sql_rows(daily_energy_sql, warehouse(size))
    }
    sites = {
        s
        for s, day in energy
        if s is not None and day and TRAINING_START <= day <= TRAINING_END
    }
    lookback_days, forecast_days = (
        [TRAINING_END + timedelta(n + 1) for n in offsets]
        for offsets in (range(-28, 0), range(28))
    )
    result = collect_rows(QUERIES["energy_forecast"](spark, warehouse(size)))
    actuals = [
        (site, day, energy.get((site, day), 0.0))
        for site in sites
        for day in forecast_days
    ]
    assert_same_rows([row[:3] for row in result], actuals)
    assert all(0 <= row[3] < math.inf for row in result)
    if allowed:
        means = {
            site: np.mean([energy.get((site, day), 0) for day in lookback_days])
            for site in sites
        }
        baseline_error = sum(abs(actual - means[site]) for site, _, actual in actuals)
        assert (
            sum(abs(actual - predicted) for *_, actual, predicted in result)
            < allowed * baseline_error
        )


def test_forecast_ignores_days_outside_training_window(data):
    usage_df = load_usage_with_energy(data, SNAPSHOT)
    training_df = usage_df.where(F.col("day").between(TRAINING_START, TRAINING_END))
    forecasts = (
        forecast.forecast_sites(df, TRAINING_START, TRAINING_END)
        for df in (usage_df, training_df)
    )
    assert_same_rows(
        *(collect_rows(df, "site", "day", "forecast_wh") for df in forecasts)
    )


@pytest.mark.parametrize("size", ["awkward", "sf0.001", "sf0.01"])
def test_segments_are_compact_and_assign_users_to_nearest_centroid(
    spark, warehouse, size
):
    result = QUERIES["user_segments"](spark, warehouse(size))
    share_sql = """SELECT user_id,
        coalesce(sum(requests) FILTER (task = 'Reasoning'), 0) / sum(requests)
        FROM usage WHERE user_id IS NOT NULL AND requests > 0 GROUP BY 1"""
    assert_same_rows(
        collect_rows(result, "user_id", "reasoning_share"),
        collect_sql_rows(share_sql, warehouse(size)),
    )
    users = result.toPandas()
    features = users[list(segments.SHARES)]
    centroids = features.groupby(users.segment).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    sq_errors = ((features - centroids.loc[users.segment].to_numpy()) ** 2).sum(axis=1)
    assert np.allclose(features.sum(axis=1), 1) and set(users.segment) <= set(range(5))
    assert np.mean(sq_errors <= sq_distances.min(axis=1) + 1e-12) > 0.95
    assert (
        len(users) < 100
        or sq_errors.sum() < 0.4 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_segmentation_is_independent_of_partitioning_and_handles_identical_features(
    data,
):
    shares = segments.compute_task_shares(
        data.table("usage_log"), AliasRules.load(data)
    )
    assert collect_rows(segments.segment_users(shares)) == collect_rows(
        segments.segment_users(shares.repartition(3))
    )
    uniform_shares = shares.withColumns(dict.fromkeys(segments.SHARES, F.lit(0.2)))
    assert set(collect_rows(segments.segment_users(uniform_shares), "segment")) == {
        (0,)
    }


def test_flags_only_energy_not_explained_by_usage(spark):
    rng = random.Random(0)
    days = [date(2025, 1, 1) + timedelta(n) for n in range(120)]
    daily_requests = {
        day: rng.randrange(800, 1200) if day.weekday() < 5 else 100 for day in days
    }
    daily_requests[days[50]] = 9000
    # Meter 1 has weekday-level consumption on a Sunday, which is only anomalous relative to usage.
    injected_kwh = {
        (1, days[4]): 2.0,
        (2, days[30]): 50.0,
        (2, days[31]): 1e6,
        (3, days[2]): 9.0,
    }
    daily_kwh = [
        (meter, day, (0.5 + 0.002 * meter * daily_requests[day]) * rng.gauss(1, 0.03))
        for meter, meter_days in ((1, days), (2, days), (3, days[:5]))
        for day in meter_days
    ]
    daily_kwh = [
        (meter, day, kwh + injected_kwh.get((meter, day), 0))
        for meter, day, kwh in daily_kwh
    ]
    daily_kwh += [(4, day, 0.0) for day in days] + [
        (5, days[0], math.nan),
        (5, days[1], -1.0),
    ]
    readings = [
        (
            reading_id,
            meter,
            "hall" if reading_id % 40 else None,
            datetime(*day.timetuple()[:3], 23),
            kwh,
            None,
            None,
        )
        for reading_id, (meter, day, kwh) in enumerate(daily_kwh)
    ]
    usage = [
        (
            usage_id,
            str(day),
            "m",
            1,
            None,
            "hall",
            requests,
            None,
            None,
            None,
            datetime(2026, 1, 1),
        )
        for usage_id, (day, requests) in enumerate(daily_requests.items())
    ]
    result = anomalies.detect_meter_anomalies(
        table(spark, SCHEMAS["energy_readings"], readings + readings[:30]),
        table(spark, SCHEMAS["usage_log"], usage + usage[:30]),
    )
    assert result.count() == 3 * len(days) + 5
    assert (
        collect_rows(result.where("is_anomaly"), "meter_id", "day")
        == sorted(injected_kwh)[:3]
    )


def test_drafts_reproduce_held_out_rules(data):
    rules = data.table("alias_rules")
    cards = data.table("model_cards")
    is_held_out = F.pmod(F.xxhash64("model"), F.lit(3)) == 0
    drafts = rule_drafts.draft_rules(
        rules.where(is_held_out).select("model"),
        AliasRules(rules.where(~is_held_out)),
        load_snapshot(data, SNAPSHOT),
        cards,
    )
    drafts_by_alias = {
        alias: rest
        for alias, *rest in collect_rows(drafts, "model", "task", "deployed_model")
    }
    held_out = collect_rows(rules.where(is_held_out).dropna())
    assert (
        np.mean([drafts_by_alias[alias][0] == task for alias, task, _ in held_out])
        > 0.9
    )
    targets = {
        alias: url.rstrip("/").split("?")[0].split("/", 3)[-1]
        for alias, _, url in held_out
    }
    assert (
        np.mean(
            [drafts_by_alias[alias][1] == target for alias, target in targets.items()]
        )
        > 0.85
    )


def test_unscored_model_falls_back_to_proxy_model(spark):
    cards = [
        ("acme/Falcon-Chat-7B", None, "Chat", 7.0, 16),
        ("tuner/Falcon-Chat-7B-legal", "acme/Falcon-Chat-7B", "Chat", 7.0, 16),
        ("other/Heron-8B", None, "Chat", 8.0, 16),
        ("other/Osprey-Paint", None, "Paint", None, None),
    ]
    scores = [
        ("chat", "acme/Falcon-Chat-7B", 4.0),
        ("chat", None, 1.0),
        ("chat", "x/Heron-8B/v2", 1.0),
    ]
    rules = [("falcon", "Chat", "https://hub.example.org/acme/Falcon-Chat-7B")]
    falcon_url = "https://hub.example.org/acme/Falcon-Chat-7B"
    expected = [
        ("", None, None, "no_match"),
        ("FALCON_chat_7b", "Chat", falcon_url, "benchmarked"),
        ("falcon-chat-7b-legal-prod", "Chat", falcon_url, "ancestor"),
        ("my-heron8b", "Chat", falcon_url, "peer"),
        (
            "ospreypainte",
            "Paint",
            "https://hub.example.org/other/Osprey-Paint",
            "unscored",
        ),
        ("unheard-of", None, None, "no_match"),
    ]
    drafts = rule_drafts.draft_rules(
        table(spark, "model string", (row[:1] for row in expected)),
        AliasRules(table(spark, SCHEMAS["alias_rules"], rules)),
        split_models(
            table(spark, "score_type string, model string, score double", scores)
        ),
        table(spark, SCHEMAS["model_cards"], cards),
    )
    assert collect_rows(drafts, "model", "task", "hf_url", "basis") == expected


def test_candidates_include_all_models_with_same_or_similar_name(spark):
    models = [
        "acme/Falcon-Chat",
        "other/falcon_chat",
        "third/Falcon-Chats",
        "acme/Heron",
    ]
    pairs = rule_drafts.generate_candidate_pairs(
        table(spark, "model string, text string", [("falcon-chat", "falconchat")]),
        table(spark, "deployed_model string", ((model,) for model in models)),
    )
    assert {model for (model,) in collect_rows(pairs, "deployed_model")} == set(
        models[:3]
    )


def test_candidates_with_identical_features_are_deduplicated_by_tie_break(spark):
    # Synthetic data: two companies publish the same 676 near-duplicate model names.
    names = [f"{a}{b}-chat-70b-plus" for a in ascii_lowercase for b in ascii_lowercase]
    models = [(f"{company}/{name}",) for company in ("acme", "zeta") for name in names]
    catalogue = table(spark, "deployed_model string", models)
    aliases = [("taught", "00chat70bplus"), ("new", "11chat70bplus")]
    pairs = rule_drafts.generate_candidate_pairs(
        table(spark, "model string, text string", aliases),
        catalogue.withColumn("rank", F.xxhash64("deployed_model")),
        tie_break="rank",
        keep_ties=F.col("model") == "taught",
    )
    candidates = collect_rows(
        rule_drafts._with_features(pairs), "rank", "model", "evidence"
    )
    training_pairs, inference_pairs = (
        [
            (tuple(features), rank)
            for rank, model, features in candidates
            if model == alias
        ]
        for alias, _ in aliases
    )
    best_rank_by_features = dict(reversed(training_pairs))
    assert len(training_pairs) >= len(models) and len(best_rank_by_features) < 20
    assert sorted(inference_pairs) == sorted(best_rank_by_features.items())


def test_stop_word_count_is_not_capped(spark):
    curated = [
        (f"{name}-pool{n}", f"x/{name}") for n in range(300) for name in ("a", "b", "c")
    ]
    stop_words = rule_drafts.find_stop_words(
        table(spark, "model string, target string", curated)
    )
    assert stop_words.count() == 300


def test_drafts_all_unmapped_aliases_and_evaluates_all_held_out_rules(
    spark, data, caplog
):
    with caplog.at_level("INFO", "wattledger"):
        drafts = collect_rows(
            QUERIES["alias_link_learning"](spark, data.location), "model", "basis"
        )
    unmapped_sql = (
        "SELECT DISTINCT model FROM usage WHERE NOT has_rule AND model IS NOT NULL"
    )
    assert [row[:1] for row in drafts] == collect_sql_rows(unmapped_sql, data.location)
    assert {"benchmarked", "no_match"} <= {basis for _, basis in drafts}
    ((n_correct, n_tested),) = (
        record.args for record in caplog.records if "held-out" in record.msg
    )
    held_out = data.table("alias_rules").where(
        "pmod(hash(model), 5) = 0 AND hf_url IS NOT NULL"
    )
    assert n_tested == held_out.count() and n_correct > 0.8 * n_tested


def test_sample_anomalies_are_rare_and_have_positive_excess(spark, data):
    result = QUERIES["meter_anomaly_detection"](spark, data.location)
    daily_rows = collect_rows(result, "is_anomaly", "excess_kwh")
    excesses = [excess for is_anomaly, excess in daily_rows if is_anomaly]
    assert 0 < len(excesses) < 0.03 * len(daily_rows) and min(excesses) > 0
