"""PSI fixtures, evaluation metrics, scoring-input rules and registry decisions."""

import json

import pytest
from pyspark.sql import functions as F

from ordertide.operators import drift, metrics, registry, scoring


def _psi(spark, baseline, current):
    base = spark.createDataFrame([("x", float(v)) for v in baseline], "feature string, value double")
    cur = spark.createDataFrame([("x", float(v)) for v in current], "feature string, value double")
    cuts = drift.quantile_cuts(base)
    row = drift.feature_psi(drift.bin_shares(base, cur, cuts), cuts).first()
    return row.psi, row.n_edges, cuts


@pytest.mark.parametrize("baseline,current,expected", [
    (range(1, 11), range(1, 11), 0.0),
    (range(1, 11), [v * 1.3 for v in range(1, 11)], 3.8697),
    ([5] * 10, range(1, 11), 0.0),
    ([0] * 6 + [30] * 5, [30] * 11, 0.0),
    ([0] * 4 + [1] * 4 + [2] * 3, [0, 1, 1, 2], 0.0612),
    ([0] * 4 + [1] * 4 + [2] * 3, [0, 1, 1, 1, 2], 0.1353),
])
def test_psi_fixtures(spark, baseline, current, expected):
    psi, _, _ = _psi(spark, list(baseline), list(current))
    assert psi == pytest.approx(expected, abs=5e-5)


def test_cuts_are_interpolated_and_opened(spark):
    _, n_edges, cuts = _psi(spark, list(range(1, 11)), [1])
    edges = [r.edge for r in cuts.orderBy("edge_index").collect()]
    assert n_edges == 11
    assert edges[0] == float("-inf") and edges[-1] == float("inf")
    assert edges[1:-1] == pytest.approx([1.9, 2.8, 3.7, 4.6, 5.5, 6.4, 7.3, 8.2, 9.1])


def test_cuts_over_many_ranges_equal_exact_percentiles(spark):
    rows = spark.range(5000).selectExpr("stack(2, 'even', id * 1.5D, 'tied', floor(sqrt(id % 900)) - 3.25D) as (feature, value)")
    cuts = drift.quantile_cuts(rows, 7).collect()
    for r in rows.groupBy("feature").agg(F.percentile("value", F.array(*[F.lit(k / 7) for k in range(8)])).alias("q")).collect():
        found = [c.edge for c in sorted(cuts, key=lambda c: c.edge_index) if c.feature == r.feature]
        assert found[1:-1] == pytest.approx(sorted(set(r.q))[1:-1])


def test_status_thresholds_and_verdict(spark):
    df = spark.createDataFrame([("a", 0.10), ("b", 0.1001), ("c", 0.25), ("d", 0.2501)],
                               "feature string, psi double")
    got = {r.feature: r.status for r in drift.drift_status(df).collect()}
    assert got == {"a": "stable", "b": "moderate", "c": "moderate", "d": "strong"}
    verdict = drift.drift_verdict(drift.drift_status(df)).first()
    assert (verdict.overall, verdict.recommendation) == ("strong", "retrain")
    calm = drift.drift_verdict(drift.drift_status(df.where("feature = 'a'"))).first()
    assert (calm.overall, calm.recommendation) == ("stable", "no_action")
    report = json.loads(drift.drift_report(drift.drift_status(df)).first().report)
    assert report["thresholds"] == {"moderate": 0.1, "strong": 0.25}
    assert report["features"]["b"] == {"psi": 0.1001, "status": "moderate"}


def test_approximate_cuts_stay_within_the_rank_bound(spark):
    values = [float(i % 997) for i in range(20000)]
    base = spark.createDataFrame([("x", v) for v in values], "feature string, value double")
    approx = [r.edge for r in drift.approx_quantile_cuts(base).orderBy("edge_index").collect()][1:-1]
    ordered = sorted(values)
    n = len(values)
    for p, edge in zip([i / 10 for i in range(1, 10)], approx):
        lo = next(i for i, v in enumerate(ordered) if v >= edge)
        hi = max(i for i, v in enumerate(ordered) if v <= edge)
        target = p * (n - 1)
        assert lo - 0.001 * n <= target <= hi + 0.001 * n


@pytest.fixture()
def scored(spark):
    rows = [(0.9, 1), (0.5, 1), (0.4, 1), (0.6, 0), (0.5, 0), (0.2, 0), (0.1, 0)]
    return spark.createDataFrame(rows, "score double, label int")


def test_auc_counts_ties_half(scored):
    row = metrics.roc_auc(scored).first()
    assert row.auc == pytest.approx(8.5 / 12)
    assert (row.n_pos, row.n_neg) == (3, 4)


def test_auc_matches_pair_counting_on_many_scores(spark):
    rows = [((i * 7919) % 1000 / 1000.0, int((i * 31) % 7 < 3)) for i in range(5000)]
    df = spark.createDataFrame(rows, "score double, label int")
    pos = [s for s, y in rows if y == 1]
    neg = sorted(s for s, y in rows if y == 0)
    import bisect
    wins = sum(bisect.bisect_left(neg, s) + 0.5 * (bisect.bisect_right(neg, s) - bisect.bisect_left(neg, s))
               for s in pos)
    assert metrics.roc_auc(df, buckets=16).first().auc == pytest.approx(wins / (len(pos) * len(neg)))


def test_auc_is_null_for_one_class(spark):
    df = spark.createDataFrame([(0.3, 1), (0.4, 1)], "score double, label int")
    assert metrics.roc_auc(df).first().auc is None


def test_confusion_and_report(scored):
    cm = {(r.actual, r.predicted): r["count"] for r in metrics.confusion_matrix(scored).collect()}
    assert cm == {(1, 1): 1, (1, 0): 2, (0, 1): 1, (0, 0): 3}
    report = {r.label: r for r in metrics.classification_report(metrics.confusion_matrix(scored)).collect()}
    assert report["1"].recall == pytest.approx(1 / 3)
    assert report["1"].precision == pytest.approx(0.5)
    assert report["accuracy"].f1 == pytest.approx(4 / 7) and report["accuracy"].precision is None
    assert report["weighted avg"].support == 7


def test_at_risk_rule(spark):
    df = spark.createDataFrame([(0.5,), (0.4996,), (0.9,), (0.1,), (None,)], "churn_probability double")
    got = [(r.at_risk, r.action) for r in scoring.recommend_action(df).collect()]
    assert got == [(True, "offer_pause"), (False, "none"), (True, "offer_pause"), (False, "none"),
                   (None, None)]


# Request bodies made up for this test.
BODIES = [
    ('{"n_gaps": 3, "gap_mean": 1.5, "gap_std": 0.5, "gap_max": 2, "gap_min": 1}', None),
    ('{"n_gaps": 3.0, "gap_mean": "1.5", "gap_std": 0.5, "gap_max": 2, "gap_min": -1, "x": 1}', None),
    ('{"n_gaps": 3.5, "gap_mean": 1.5, "gap_std": 0.5, "gap_max": 2, "gap_min": 1}', "invalid_n_gaps"),
    ('{"n_gaps": true, "gap_mean": 1.5, "gap_std": 0.5, "gap_max": 2, "gap_min": 1}', "invalid_n_gaps"),
    ('{"n_gaps": 3, "gap_mean": null, "gap_std": 0.5, "gap_max": 2, "gap_min": 1}', "invalid_gap_mean"),
    ('{"n_gaps": 3, "gap_mean": 1.5, "gap_std": "abc", "gap_max": 2, "gap_min": 1}', "invalid_gap_std"),
    ('{"n_gaps": 3, "gap_mean": 1.5, "gap_std": 0.5, "gap_min": 1}', "invalid_gap_max"),
    ('{"payload": {"n_gaps": 3}}', "invalid_n_gaps"),
    ('{"n_gaps": 3, "gap_mean"', "unreadable_body"),
    ('[1, 2]', "unreadable_body"),
]


def test_scoring_input_rules(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(BODIES)], "request_id long, body string")
    got = {r.request_id: r for r in scoring.check_scoring_input(df).collect()}
    for i, (_, reason) in enumerate(BODIES):
        assert got[i].reason == reason, (BODIES[i], got[i].reason)
        assert got[i].valid == (reason is None)
    assert got[1].n_gaps == 3 and got[1].gap_mean == 1.5 and got[1].gap_min == -1.0
    assert got[2].n_gaps is None


# Registry records made up for this test.
RECORDS = [
    (1, "2026-01-01 00:00:00", '{"recall": 0.5, "ROC_AUC_test": 0.7134, "auc_note": "holdout"}', 0.7134),
    (2, "2026-01-02 00:00:00", '{"auc_label": "roc", "auc": 0.68}', 0.68),
    (3, "2026-01-03 00:00:00", '{"auc": "0.9", "b_auc": 0.6}', 0.6),
    (4, "2026-01-04 00:00:00", '{"auc": 0, "recall": 0.5}', None),
    (5, "2026-01-05 00:00:00", "{'auc': 0.7", None),
    (6, "2026-01-06 00:00:00", None, None),
    (7, "2026-01-07 00:00:00", '{"auc": true}', None),
]


@pytest.fixture()
def registry_df(spark):
    rows = [(v, s, "warehouse", m) for v, s, m, _ in RECORDS]
    return (spark.createDataFrame(rows, "version_id long, saved_at string, source string, metrics string")
            .withColumn("saved_at", F.to_timestamp("saved_at")))


def test_recorded_auc_reads_the_first_numeric_auc_key(registry_df):
    got = {r.version_id: r.auc for r in registry_df.select("version_id", registry.recorded_auc(F.col("metrics")).alias("auc")).collect()}
    assert got == {v: a for v, _, _, a in RECORDS}


def test_champion_and_promotion(spark, registry_df):
    champ = registry.champion_auc(registry_df.where("version_id <= 2")).first()
    assert (champ.version_id, champ.auc) == (2, 0.68)
    one = spark.createDataFrame([(1, 0.7079)], "version_id long, auc double")
    assert registry.promotion_decision(one, 0.70).first().decision == "promoted"
    assert registry.promotion_decision(one, 0.69).first().decision == "rejected"
    none = spark.createDataFrame([(None, None)], "version_id long, auc double")
    assert registry.promotion_decision(none, 0.1).first().decision == "promoted"


def test_promotion_history_moves_the_bar(spark, registry_df):
    got = [(r.version_id, r.champion_before, r.decision)
           for r in registry.promotion_history(spark, registry_df).collect()]
    assert got == [(1, None, "promoted"), (2, 0.7134, "rejected"), (3, 0.7134, "rejected"),
                   (4, 0.7134, "skipped"), (5, 0.7134, "skipped"), (6, 0.7134, "skipped"),
                   (7, 0.7134, "skipped")]


def test_histogram_integrates_to_one_and_correlations_match_numpy(spark):
    import numpy as np
    from ordertide.operators import explore
    rng = np.random.default_rng(11)
    rows = [(i, int(rng.integers(2, 30)), float(round(rng.random() * 30, 2)), 1.0, 2.0, 3.0, int(rng.random() < 0.3))
            for i in range(500)]
    rows.append((999, 3, 7.0, 1.0, 2.0, 3.0, 1))
    df = spark.createDataFrame(rows, "user_id long, n_gaps long, gap_mean double, gap_std double, "
                                     "gap_max double, gap_min double, churn int")
    hist = explore.class_histogram(df).collect()
    for c in (0, 1):
        bins = [r for r in hist if r.churn == c]
        assert len(bins) == 40
        assert sum(r.density * (r.bin_end - r.bin_start) for r in bins) == pytest.approx(1.0)
    corr = {r.feature: r.correlation for r in explore.label_correlations(df).collect()}
    y = np.array([r[6] for r in rows], dtype=float)
    for i, f in enumerate(["n_gaps", "gap_mean"], start=1):
        x = np.array([r[i] for r in rows], dtype=float)
        assert corr[f] == pytest.approx(np.corrcoef(x, y)[0, 1])
    assert corr["gap_std"] is None
    ranks = [r.feature for r in explore.label_correlations(df).orderBy("rank").collect()]
    assert ranks[-3:] == ["gap_max", "gap_min", "gap_std"]
