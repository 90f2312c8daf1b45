"""Tests for sketch error bounds and model performance on held-out data."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import mean

import pytest
from pyspark.sql import functions as F

from dutybook.defaults import FORECAST_FROM, TODAY, TRAIN_BEFORE
from dutybook.definitions import load_sql_definition
from dutybook.operators.agency import feedback, predictions, recommendations
from dutybook.operators.agency.homes import homes_served
from dutybook.operators.timeclock.estimates import estimate_shift_lengths
from dutybook.plans import attendance, business, scheduling, timeclock
from tests.support import collect_multiset, create_df, collect_tuples, run_sql


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def fit_mean_baseline(pairs: list[tuple]):
    """Return a baseline that predicts the per-key mean, or the global mean for unseen keys."""
    means = {
        key: mean(values)
        for key, values in group_by_key(pairs).items()
        if key is not None
    }
    global_mean = mean(value for _, value in pairs)
    return lambda key: means.get(key, global_mean)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_percentiles_are_observed_lengths_within_rank_tolerance(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    lengths_by_month = group_by_key(
        (start.date().replace(day=1), (end - start) // timedelta(microseconds=1))
        for *_, start, end in collect_tuples(run_sql("FROM shifts", data_dir))
        if start and end
    )
    result = collect_tuples(timeclock.shift_length_percentiles(spark, data_dir))
    assert {row[0] for row in result} == set(lengths_by_month)
    for month, count, *percentiles in result:
        sorted_lengths, tolerance = sorted(lengths_by_month[month]), 0.002 * count + 1
        assert count == len(sorted_lengths)
        for quantile, length in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            ranks = range(
                bisect_left(sorted_lengths, length) + 1,
                bisect_right(sorted_lengths, length) + 1,
            )
            assert any(abs(rank - quantile * count) <= tolerance for rank in ranks)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_homes_served_is_exact_at_low_cardinality(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    exact_counts = run_sql(load_sql_definition("exact_homes_served"), data_dir)
    assert collect_multiset(business.homes_served(spark, data_dir)) == collect_multiset(
        exact_counts
    )


def test_homes_served_is_within_tolerance_at_high_cardinality(spark):
    homes_df = spark.range(90_000).selectExpr("id AS home_id", "'Lima' AS city")
    visits_df = spark.range(120_000).selectExpr(
        "id % 90000 AS home_id",
        "make_date(2024, id div 60000 + 1, 1) AS visit_date",
        "true AS done",
    )
    for span, estimate in collect_tuples(
        homes_served(visits_df, homes_df), "span", "homes_est"
    ):
        assert estimate == pytest.approx(90_000 if span == "year" else 60_000, rel=0.03)


def test_no_show_risk_beats_per_worker_rate_baseline(spark, sample_dir):
    risk_scores = dict(collect_tuples(attendance.no_show_risk(spark, sample_dir)))
    visits = run_sql(
        "SELECT visit_id, worker_id, visit_date, NOT done FROM visits", sample_dir
    )
    labeled = [visit for visit in collect_tuples(visits) if None not in visit[2:]]
    baseline = fit_mean_baseline(
        [(worker, missed) for _, worker, day, missed in labeled if day < TRAIN_BEFORE]
    )
    held_out = [
        (visit_id, worker, missed)
        for visit_id, worker, day, missed in labeled
        if TRAIN_BEFORE <= day <= TODAY
    ]

    brier_score = mean(
        (risk_scores[visit_id] - missed) ** 2 for visit_id, _, missed in held_out
    )
    assert brier_score < mean(
        (baseline(worker) - missed) ** 2 for _, worker, missed in held_out
    )


def test_no_show_risk_handles_edge_cases_without_label_leakage(spark, awkward):
    visits_df = create_df(spark, "visits", awkward["visits"])
    is_held_out = F.col("visit_date") >= TRAIN_BEFORE
    flipped_df = visits_df.withColumn(
        "done", F.when(is_held_out, ~F.col("done")).otherwise(F.col("done"))
    )
    risk_scores = collect_tuples(predictions.no_show_risk(visits_df, TRAIN_BEFORE))

    assert collect_multiset([row[:1] for row in risk_scores]) == collect_multiset(
        visits_df.filter(is_held_out), "visit_id"
    )
    assert all(0 < probability < 1 for _, probability in risk_scores)
    assert collect_multiset(
        predictions.no_show_risk(flipped_df, TRAIN_BEFORE)
    ) == collect_multiset(risk_scores)
    untrained_df = predictions.no_show_risk(visits_df.filter(is_held_out), TRAIN_BEFORE)
    assert set(collect_tuples(untrained_df, "miss_prob")) == {(0.5,)}


def test_shift_length_estimate_beats_per_employee_mean_baseline(spark, sample_dir):
    estimates = collect_tuples(timeclock.shift_length_estimate(spark, sample_dir))
    predicted_hours = {(employee, start): hours for employee, start, hours in estimates}
    valid_shifts = [
        (employee, start, (end - start) / timedelta(hours=1))
        for _, employee, start, end in collect_tuples(
            run_sql("FROM shifts", sample_dir)
        )
        if employee and start and end and start < end <= start + timedelta(days=1)
    ]
    held_out = [shift for shift in valid_shifts if shift[1].date() >= TRAIN_BEFORE]
    train_pairs = [
        (employee, hours)
        for employee, start, hours in valid_shifts
        if start.date() < TRAIN_BEFORE
    ]
    baseline = fit_mean_baseline(train_pairs)

    mae = mean(
        abs(predicted_hours[employee, start] - hours)
        for employee, start, hours in held_out
    )
    assert mae < mean(
        abs(baseline(employee) - hours) for employee, _, hours in held_out
    )


def test_shift_length_estimate_handles_edge_cases_without_label_leakage(spark, awkward):
    shifts_df = create_df(spark, "shifts", awkward["shifts"])
    is_held_out = F.col("clock_in").cast("date") >= TRAIN_BEFORE
    masked_df = shifts_df.withColumn(
        "clock_out", F.when(~is_held_out, F.col("clock_out"))
    )
    expected_keys_df = (
        shifts_df.filter(is_held_out)
        .select("employee_id", "clock_in")
        .dropna()
        .distinct()
    )
    estimates = collect_tuples(estimate_shift_lengths(shifts_df, TRAIN_BEFORE))

    assert collect_multiset([row[:2] for row in estimates]) == collect_multiset(
        expected_keys_df
    )
    assert all(0 < hours <= 24 for *_, hours in estimates)
    assert collect_multiset(
        estimate_shift_lengths(masked_df, TRAIN_BEFORE)
    ) == collect_multiset(estimates)
    untrained_df = estimate_shift_lengths(shifts_df.filter(is_held_out), TRAIN_BEFORE)
    assert set(collect_tuples(untrained_df, "expected_hours")) == {(8.0,)}


def test_demand_forecast_beats_eight_week_mean_baseline(spark, sample_dir):
    query = "SELECT city, visit_date FROM visits JOIN homes USING (home_id)"
    demand = Counter(
        (city, day - timedelta(days=day.weekday()))
        for city, day in collect_tuples(run_sql(query, sample_dir))
        if city is not None and day
    )
    lookback_weeks = [FORECAST_FROM - timedelta(weeks=lag) for lag in range(1, 9)]
    model_error = baseline_error = 0
    for city, week, predicted in collect_tuples(
        scheduling.visit_demand_forecast(spark, sample_dir)
    ):
        model_error += abs(predicted - demand[city, week])
        baseline_error += abs(
            mean(demand[city, past_week] for past_week in lookback_weeks)
            - demand[city, week]
        )
    assert 0 < model_error < baseline_error


def test_demand_forecast_tracks_steady_and_inactive_cities(spark):
    homes_df = create_df(
        spark, "home_id bigint, city string", enumerate(["steady", "gone", "new", None])
    )
    weeks = [FORECAST_FROM - timedelta(weeks=lag) for lag in range(1, 41)]
    rows = [(0, week + timedelta(days=day)) for week in weeks for day in (0, 3, 6)]
    rows += [
        (1, weeks[-1]),
        (2, FORECAST_FROM),
        (3, weeks[0]),
        (9, weeks[0]),
        (0, None),
    ]
    rows += [(0, FORECAST_FROM)] * 50
    visits_df = create_df(spark, "home_id bigint, visit_date date", rows)

    forecast = collect_tuples(
        predictions.demand_forecast(visits_df, homes_df, FORECAST_FROM)
    )
    assert {row[1] for row in forecast} == {
        FORECAST_FROM + timedelta(weeks=n) for n in range(8)
    }
    assert group_by_key((city, predicted) for city, _, predicted in forecast) == {
        "steady": [pytest.approx(3)] * 8,
        "gone": [pytest.approx(0, abs=0.01)] * 8,
    }


def split_train_test_pairs(data_dir: str) -> tuple[dict[int, set], set[tuple]]:
    """Return each home's workers before the training cutoff, and held-out (home, worker) pairs."""
    seen_workers, test_pairs = defaultdict(set), set()
    completed_visits = run_sql(
        "SELECT home_id, worker_id, visit_date FROM visits WHERE done", data_dir
    )
    for home, worker, day in collect_tuples(completed_visits.drop_null()):
        if day < TRAIN_BEFORE:
            seen_workers[home].add(worker)
        else:
            test_pairs.add((home, worker))
    return seen_workers, test_pairs


def assert_recommends_unseen_workers(
    result: list[tuple], seen_workers: dict[int, set]
) -> None:
    all_workers = set().union(*seen_workers.values())
    ranked_by_home = group_by_key(
        (home, (rank, worker)) for home, rank, worker in sorted(result)
    )
    assert set(ranked_by_home) <= set(seen_workers)
    for home, workers in seen_workers.items():
        expected_count = min(5, len(all_workers - workers))
        assert [rank for rank, _ in ranked_by_home[home]] == list(
            range(1, expected_count + 1)
        )
        assert (
            len(
                {worker for _, worker in ranked_by_home[home]} & (all_workers - workers)
            )
            == expected_count
        )


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    seen_workers, test_pairs = split_train_test_pairs(sample_dir)
    result = collect_tuples(scheduling.worker_recommendations(spark, sample_dir))
    assert_recommends_unseen_workers(result, seen_workers)

    home_counts = Counter(
        worker for workers in seen_workers.values() for worker in workers
    )
    popular_workers = sorted(
        home_counts, key=lambda worker: (-home_counts[worker], worker)
    )
    baseline_pairs = {
        (home, worker)
        for home, workers in seen_workers.items()
        for worker in [
            candidate for candidate in popular_workers if candidate not in workers
        ][:5]
    }
    assert len({(home, worker) for home, _, worker in result} & test_pairs) > 2 * len(
        baseline_pairs & test_pairs
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_recommendations_handle_home_with_few_unseen_workers(spark, awkward_dir):
    result = collect_tuples(scheduling.worker_recommendations(spark, awkward_dir))
    assert_recommends_unseen_workers(result, split_train_test_pairs(awkward_dir)[0])


def test_recommendations_rank_cooccurrence_above_popularity(spark):
    rows = [(1, 10), (1, 10), (1, 11), (2, 10), (3, 12), (4, 12), (5, 12)]
    visits_df = create_df(spark, "home_id bigint, worker_id bigint", rows).withColumns(
        {"done": F.lit(True), "visit_date": F.lit(date(2024, 1, 1))}
    )
    result = recommendations.recommend_workers(visits_df, TRAIN_BEFORE)
    assert collect_multiset(result.filter("home_id = 2")) == collect_multiset(
        [(2, 1, 11), (2, 2, 12)]
    )


def test_detects_synthetic_themes_and_their_tone(spark):
    # Synthetic feedback: three words from one theme plus a stop word.
    themes = {
        1: (True, "spotless shiny tidy fresh gleaming polished"),
        2: (True, "friendly kind polite cheerful warm helpful"),
        3: (False, "absent missing waited cancelled unreachable forgot"),
    }
    rng = random.Random(4)
    rows = [
        (
            worker,
            done,
            " ".join(rng.sample(words.split(), 3) + rng.sample(["the", "was"], 1)),
        )
        for worker, (done, words) in themes.items()
        for _ in range(150)
    ]
    mixed_theme_text = " ".join(words for _, words in themes.values())
    rows += [(5, True, mixed_theme_text + "!" * count) for count in range(20)]
    rows += [(4, True, "🧹 123"), (4, True, " "), (4, None, None), (None, True, "tidy")]
    visits_df = create_df(
        spark, "worker_id bigint, done boolean, feedback string", rows
    )

    result = {
        row.worker_id: row for row in feedback.feedback_themes(visits_df).collect()
    }
    for worker, (done, words) in themes.items():
        assert (result[worker].mentions, result[worker].share_pct) == (150, 100)
        assert result[worker].tone == ("praise" if done else "complaint")
        assert set(result[worker].terms.split()) == set(words.split())
    assert (result[4].theme_id, result[4].mentions) == (feedback.NO_THEME, 1)


def test_detects_rare_complaint_theme_among_more_frequent_terms(spark):
    # Synthetic feedback: each worker has 160 unique words, plus 10 shared by all workers.
    rng = random.Random(4)

    def sample_words(vocab_id: int, vocab_size: int, count: int) -> list[str]:
        word_ids = rng.sample(
            range(1000 * vocab_id, 1000 * vocab_id + vocab_size), count
        )
        return [
            "".join("abcdefghij"[int(digit)] for digit in str(word_id))
            for word_id in word_ids
        ]

    comment_counts = {1: 3000, 2: 3000, 3: 3000, 4: 3000, 5: 400}
    rows = [
        (
            worker,
            worker < 5,
            " ".join(sample_words(worker, 160, 6) + sample_words(9, 10, 2)),
        )
        for worker, count in comment_counts.items()
        for _ in range(count)
    ]
    top_terms = dict(
        Counter(word for row in rows for word in row[2].split()).most_common(650)
    )
    assert top_terms.keys().isdisjoint(sample_words(5, 160, 160))

    visits_df = create_df(
        spark, "worker_id bigint, done boolean, feedback string", rows
    )
    result = feedback.feedback_themes(visits_df).toArrow()
    expected = [
        (worker, count, "praise" if worker < 5 else "complaint")
        for worker, count in comment_counts.items()
    ]
    assert collect_multiset(
        result, "worker_id", "mentions", "tone"
    ) == collect_multiset(expected)
    assert len(collect_multiset(result, "theme_id")) == 5


def test_detects_all_themes_when_theme_count_is_high(spark):
    # Synthetic feedback: each of 26 workers has 16 unique words.
    rng = random.Random(4)

    def make_comment(vocab_id: int) -> str:
        word_ids = rng.sample(range(100 * vocab_id, 100 * vocab_id + 16), 5)
        return " ".join(map(str, word_ids)).translate(
            str.maketrans("0123456789", "abcdefghij")
        )

    workers = range(1, 27)
    rows = [
        (worker, True, make_comment(worker)) for worker in workers for _ in range(100)
    ]
    visits_df = create_df(
        spark, "worker_id bigint, done boolean, feedback string", rows
    )
    result = feedback.feedback_themes(visits_df).collect()
    assert sorted((row.worker_id, row.mentions) for row in result) == [
        (worker, 100) for worker in workers
    ]
    assert len({row.theme_id for row in result} - {feedback.NO_THEME}) == len(workers)


def test_unsupervised_themes_separate_missed_and_completed_visits(spark, sample_dir):
    missed_query = """SELECT worker_id, count(*) FROM visits
                WHERE NOT done AND trim(feedback) <> '' AND worker_id IS NOT NULL GROUP BY ALL"""
    expected = Counter(dict(collect_tuples(run_sql(missed_query, sample_dir))))
    complaints_df = business.feedback_themes(spark, sample_dir).filter(
        "tone = 'complaint'"
    )
    actual = Counter(
        dict(collect_tuples(complaints_df.groupBy("worker_id").sum("mentions")))
    )
    assert (actual & expected).total() > 0.8 * max(actual.total(), expected.total())


def test_every_comment_is_counted_under_one_theme(spark, awkward, awkward_dir):
    comment_counts = Counter(
        visit[1] for visit in awkward["visits"] if visit[1] is not None and visit[5]
    )
    mentions_df = (
        business.feedback_themes(spark, awkward_dir)
        .groupBy("worker_id")
        .sum("mentions")
    )
    assert dict(collect_tuples(mentions_df)) == comment_counts
