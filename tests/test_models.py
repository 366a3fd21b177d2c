"""Test models against closed-form solutions, held-out outcomes and synthetic cases."""

import json
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, run_sql, run_sql_as_dicts
from tests.made_up import START_MS, at, make_df, plays, make_tick
from tickplay.models import segments
from tickplay.models.logistic import TRAINING_END
from tickplay.models.price_direction import predict_price_direction
from tickplay.models.recommendations import recommend_coins
from tickplay.models.suspicion import compute_suspicion_scores
from tickplay.models.top_finish import predict_top_finish
from tickplay.plans.play_pricing import balance_audit
from tickplay.queries import models
from tickplay.queries.catalog import QUERIES
from tickplay.queries.shared_sql import DEDUPLICATED_PLAYS_CTES, PRICED_TICKS_CTE
from tickplay.sources.tables import read_table

FINISHED_PLAYS_SQL = (
    f"WITH {DEDUPLICATED_PLAYS_CTES} SELECT * FROM parsed WHERE isfinite(balance)"
)


@pytest.fixture(params=["sample", "awkward"])
def filled_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def roc_auc(labels, probabilities):
    score_diffs = probabilities[labels][:, None] - probabilities[~labels]
    return (np.sign(score_diffs).mean() + 1) / 2


def log_loss(labels, probabilities):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


@pytest.mark.parametrize("name", [name for name in QUERIES if hasattr(models, name)])
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, str(empty_dir)).collect() == []


def test_balance_effects_match_closed_form_ridge_solution(spark, filled_dir):
    rows = run_sql_as_dicts(
        filled_dir, f"{FINISHED_PLAYS_SQL} AND leverage IS NOT NULL"
    )
    leverage, hint_1, hint_2 = (
        np.array([row[name] or 0 for row in rows], float)
        for name in ("leverage", "airecommend_1", "airecommend_2")
    )
    terms = {
        "intercept": leverage**0,
        "leverage": leverage,
        "hint_1": hint_1,
        "hint_2": hint_2,
    }
    terms |= {
        "leverage_hint_1": leverage * hint_1,
        "leverage_hint_2": leverage * hint_2,
    }
    design = np.array(list(terms.values()))
    weights = np.linalg.solve(
        design @ design.T + np.diag([0, 1, 1, 1, 1, 1]),
        design @ [row["balance"] for row in rows],
    )
    actual = models.balance_effects_model(spark, str(filled_dir)).collect()
    assert {row.plays for row in actual} == {len(rows)}
    coefficients = {row.term: row.coefficient for row in actual}
    assert coefficients == pytest.approx(dict(zip(terms, weights)), rel=1e-8)


def test_skill_ratings_match_closed_form_ridge_solution(spark, filled_dir):
    rows = run_sql_as_dicts(
        filled_dir, f"{FINISHED_PLAYS_SQL} AND username IS NOT NULL"
    )
    pairs = [(row["username"], row["received_at"].timestamp() // 3600) for row in rows]
    effect_index = {
        effect: i for i, effect in enumerate({key for pair in pairs for key in pair})
    }
    mean = np.mean([row["balance"] for row in rows])
    lhs = 5 * np.eye(len(effect_index))
    rhs = np.zeros(len(effect_index))
    for pair, row in zip(pairs, rows):
        indices = [effect_index[effect] for effect in pair]
        lhs[np.ix_(indices, indices)] += 1
        rhs[indices] += row["balance"] - mean
    effects = np.linalg.solve(lhs, rhs)
    counts = Counter(row["username"] for row in rows)
    assert_rows_equal(
        models.player_skill_rating(spark, str(filled_dir)),
        [
            (name, count, float(mean + effects[effect_index[name]]))
            for name, count in counts.items()
        ],
    )


def test_segments_have_exact_features_and_compact_clusters(spark, filled_dir):
    features_sql = f"""WITH {DEDUPLICATED_PLAYS_CTES}
        SELECT username, avg(CAST(airecommend_1 IS TRUE AS INT)),
            avg(CAST(airecommend_2 IS TRUE AS INT)), avg(CAST((leverage >= 25) IS TRUE AS INT))
        FROM parsed WHERE username IS NOT NULL GROUP BY username"""
    actual = models.player_segments(spark, str(filled_dir)).toArrow()
    assert_rows_equal(actual.drop_columns("segment"), run_sql(filled_dir, features_sql))

    points = np.array(actual.columns[1:4]).T
    labels = actual["segment"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    if len(points) >= 500:
        assert ((points - centroids[labels]) ** 2).mean() <= 0.35 * points.var(
            axis=0
        ).mean()


def test_top_finish_labels_use_threshold_from_deduplicated_training_plays(
    spark, filled_dir
):
    rows = run_sql_as_dicts(filled_dir, FINISHED_PLAYS_SQL)
    train_balances = sorted(
        row["balance"] for row in rows if row["received_at"] < TRAINING_END
    )
    threshold = train_balances[-(-len(train_balances) * 9 // 10) - 1]
    holdout_rows = [row for row in rows if row["received_at"] >= TRAINING_END]
    actual = models.top_finish_model(spark, str(filled_dir)).toArrow()
    expected_labels = [
        (row["play_id"], row["balance"] >= threshold) for row in holdout_rows
    ]
    assert_rows_equal(actual.drop_columns("probability"), expected_labels)

    labels = np.array(actual["is_top"])
    probabilities = np.array(actual["probability"])
    assert ((probabilities > 0) & (probabilities < 1)).all()
    if len(holdout_rows) >= 1000:
        base_rate = np.mean(np.array(train_balances) >= threshold)
        assert roc_auc(labels, probabilities) >= 0.8
        assert log_loss(labels, probabilities) < log_loss(labels, base_rate)


def test_duplicate_plays_do_not_change_training_threshold(spark):
    train_rows = [{"play_id": i, "balance": float(i)} for i in range(1, 11)]
    holdout_row = {"play_id": 11, "received_at": TRAINING_END, "balance": 9.0}
    scores_df = predict_top_finish(
        plays(spark, *train_rows, *[train_rows[-1]] * 5, holdout_row)
    )
    assert_rows_equal(scores_df.select("play_id", "is_top"), [(11, True)])


def test_holdout_balances_do_not_leak_into_predictions(spark, awkward_dir):
    plays_df = read_table(spark, awkward_dir, "game_plays")
    sign = F.when(F.col("received_at") >= F.lit(TRAINING_END), -1).otherwise(1)
    perturbed_df = plays_df.withColumn("balance", sign * F.col("balance"))
    assert_rows_equal(
        predict_top_finish(perturbed_df).drop("is_top"),
        predict_top_finish(plays_df).drop("is_top"),
    )


def test_price_direction_model_beats_random_baseline(spark, filled_dir):
    labels_sql = f"""WITH {PRICED_TICKS_CTE},
        closes AS (
            SELECT code, date_trunc('hour', traded_at) AS hour_start,
                arg_max(trade_price, trade_timestamp) AS price
            FROM priced GROUP BY ALL)
        SELECT now.code, now.hour_start, next.price > now.price
        FROM closes now JOIN closes next
            ON now.code = next.code AND next.hour_start = now.hour_start + INTERVAL 1 HOUR
        WHERE now.hour_start >= '2025-03-14'"""
    actual = models.price_direction_model(spark, str(filled_dir)).toArrow()
    assert_rows_equal(
        actual.drop_columns("probability"), run_sql(filled_dir, labels_sql)
    )
    probabilities = np.array(actual["probability"])
    assert ((probabilities > 0) & (probabilities < 1)).all()
    if len(probabilities) >= 300:
        assert roc_auc(np.array(actual["went_up"]), probabilities) >= 0.56


def test_future_ticks_do_not_leak_into_predictions(spark, sample_dir):
    ticks_df = read_table(spark, sample_dir, "tick_store")
    cutoff = F.lit(at(days=3))
    is_before_cutoff = F.timestamp_millis("trade_timestamp") < cutoff
    perturbed_df = ticks_df.withColumn(
        "trade_price", F.when(is_before_cutoff, ticks_df.trade_price).otherwise(1)
    )

    def predict_before_cutoff(df):
        return (
            predict_price_direction(df)
            .filter(F.col("hour_start") < cutoff)
            .drop("went_up")
        )

    assert_rows_equal(
        predict_before_cutoff(perturbed_df), predict_before_cutoff(ticks_df)
    )


def test_recommendations_exclude_played_coins_and_beat_popularity_baseline(
    spark, filled_dir
):
    listed_coins = {
        row["market"]
        for row in run_sql_as_dicts(filled_dir, "SELECT market FROM market_codes")
    }
    train_coins = defaultdict(set)
    holdout_coins = defaultdict(set)
    for row in run_sql_as_dicts(
        filled_dir,
        f"WITH {DEDUPLICATED_PLAYS_CTES} FROM parsed WHERE username IS NOT NULL",
    ):
        coins_by_user = (
            train_coins if row["received_at"] < TRAINING_END else holdout_coins
        )
        for coin in listed_coins.intersection(row["coin_set"]):
            coins_by_user[row["username"]].add(coin)
    player_counts = Counter(coin for coins in train_coins.values() for coin in coins)
    coins_by_popularity = sorted(
        player_counts, key=lambda coin: (-player_counts[coin], coin)
    )

    recommendations = defaultdict(dict)
    for row in models.coin_recommendations(spark, str(filled_dir)).collect():
        recommendations[row.username][row.coin] = row.position
    assert recommendations.keys() <= train_coins.keys()
    hits = baseline_hits = 0
    for username, coins in train_coins.items():
        candidates = [coin for coin in coins_by_popularity if coin not in coins]
        assert recommendations[username].keys() <= set(candidates)
        assert (
            sorted(recommendations[username].values()) == [1, 2, 3][: len(candidates)]
        )
        hits += len(holdout_coins[username].intersection(recommendations[username]))
        baseline_hits += len(holdout_coins[username].intersection(candidates[:3]))
    if len(train_coins) >= 400:
        assert hits > baseline_hits


def test_recommendations_handle_rare_coins_and_few_candidates(spark):
    common_coins = [f"C{i}" for i in range(1100)]
    coins_by_user = dict.fromkeys(["ann", "bob", "eve", "joe"], common_coins)
    coins_by_user |= {"fan": ["RARE", "RARER"], "kim": ["RARE"]}
    plays_df = plays(
        spark,
        *(
            {"username": user, "coins": json.dumps(coins)}
            for user, coins in coins_by_user.items()
        ),
    )
    markets_df = make_df(
        spark,
        "market_codes",
        [{"market": coin} for coin in common_coins + coins_by_user["fan"]],
    )
    recommendations = recommend_coins(plays_df, markets_df).collect()
    assert ("kim", 1, "RARER") in recommendations
    assert {row.coin for row in recommendations if row.username == "ann"} == {
        "RARE",
        "RARER",
    }


def test_segmentation_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(segments, "_MAX_STEPS", 0)
    with pytest.raises(ArithmeticError, match="not settled"):
        segments.segment_players(plays(spark, {"username": "ann"}))


def test_flags_synthetic_cheaters_despite_shared_username(spark):
    rng = random.Random(0)

    def make_normal_play(username):
        return {
            "username": username,
            "received_at": at(seconds=rng.uniform(0, 500_000)),
            "coins": json.dumps(rng.sample("ABCDEFG", 3)),
            "remainingtime_1": rng.randrange(30),
            "leverage": rng.choice([1, 10, 100] * 30 + [0]),
            "balance": rng.gauss(1e6, 1e4),
        }

    # Synthetic cheaters, each named after the signal it should trigger.
    cheaters = {
        "overlapping": lambda i: {"received_at": at(seconds=rng.uniform(0, 300))},
        "clockwork": lambda i: {
            "received_at": at(seconds=90 * i + rng.uniform(0, 0.1))
        },
        "replayed": lambda i: {"coins": '["A"]', "remainingtime_1": 5},
        "invalid": lambda i: {"userselltime_1": '{"coin":"A","time":61}'},
        "implausible": lambda i: {"leverage": 1, "balance": 5e6},
    }
    rows = [
        make_normal_play(f"p{i}")
        for i in range(150)
        for _ in range(rng.randrange(1, 40))
    ]
    rows += [
        make_normal_play(name) | make_overrides(i)
        for name, make_overrides in cheaters.items()
        for i in range(15)
    ]
    rows += [
        make_normal_play("guest") | {"received_at": at(days=rng.random())}
        for _ in range(3000)
    ]
    scores_df = compute_suspicion_scores(plays(spark, *rows, make_normal_play(None)))
    assert scores_df.count() == 156
    flagged_df = scores_df.filter("suspicious").select("username", "main_sign")
    assert_rows_equal(
        flagged_df, [("guest", "overlapping"), *((name, name) for name in cheaters)]
    )


def test_balance_audit_classifies_reported_balances(spark):
    ticks = [
        make_tick("A", START_MS - 61_000, 100),
        make_tick("A", START_MS - 40_000, 110),
    ]
    ticks += [
        make_tick("A", START_MS - 1000, 50),
        make_tick("STALE", START_MS - 3_600_000, 1),
    ]
    base_play = {
        "coins": '["A"]',
        "userselltime_2": '{"coin":"A","time":30}',
        "leverage": 5,
    }
    cases = [
        (base_play | {"balance": 1_500_000.0}, 1.5e6, "confirmed"),
        (base_play | {"balance": 1_600_000.0}, 1.5e6, "overstated"),
        (base_play | {"balance": 1_400_000.0}, 1.5e6, "understated"),
        (base_play | {"balance": -1.0}, 1.5e6, "impossible"),
        ({"coins": '["A"]', "leverage": 5, "balance": 0.0}, 0.0, "confirmed"),
        (base_play | {"coins": '["A","STALE"]', "balance": 1.0}, 1.25e6, "understated"),
        (
            base_play | {"coins": '["STALE"]', "balance": 1_090_000.0},
            1e6,
            "inconclusive",
        ),
        (base_play | {"leverage": 100, "balance": 11_900_000.0}, 11e6, "inconclusive"),
        (
            base_play | {"coins": '["A","UNTRADED"]', "balance": 1.0},
            None,
            "unverifiable",
        ),
    ]
    plays_df = plays(spark, *(play for play, *_ in cases))
    audit_df = balance_audit(plays_df, make_df(spark, "tick_store", ticks))
    assert_rows_equal(
        audit_df.select("play_id", "expected_balance", "verdict"),
        [(play_id, *expected) for play_id, (_, *expected) in enumerate(cases)],
    )
    stale_df = audit_df.filter("play_id = 6").select("price_age_ms", "tolerance")
    assert_rows_equal(stale_df, [(3_600_000, 100_000.0)])
