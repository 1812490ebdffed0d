"""Drift monitoring, scoring-input checks, exploration and registry reports.

Drift compares the churn features the model was trained on (the churn
dataset built from the order history) with the features of served scoring
requests (the valid rows of the request log, each logged row counted).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators import drift, explore, registry, scoring
from ordertide.operators.features import FEATURES, churn_dataset
from ordertide.session import checkpoint_root, run_folder
from ordertide.sources.tables import read_table


def _baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.long_values(churn_dataset(read_table(spark, data_dir, "shop_orders")), FEATURES)


def _checked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.check_scoring_input(read_table(spark, data_dir, "score_requests"))


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.long_values(scoring.valid_features(_checked_requests(spark, data_dir)), FEATURES)


def _psi(spark: SparkSession, data_dir: str, approximate: bool = False) -> DataFrame:
    base, cur = _baseline(spark, data_dir), _current(spark, data_dir)
    cuts = drift.approx_quantile_cuts(base) if approximate else drift.quantile_cuts(base)
    return drift.feature_psi(drift.bin_shares(base, cur, cuts), cuts)


def quantile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile edges of the training features."""
    return drift.quantile_cuts(_baseline(spark, data_dir))


def approx_quantile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile edges from a bounded-memory sketch of the training features."""
    return drift.approx_quantile_cuts(_baseline(spark, data_dir))


def bin_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and served shares per feature and decile bin."""
    base, cur = _baseline(spark, data_dir), _current(spark, data_dir)
    return drift.bin_shares(base, cur, drift.quantile_cuts(base))


def feature_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI per feature between training and served features."""
    return _psi(spark, data_dir)


def drift_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI and drift status per feature."""
    return drift.drift_status(_psi(spark, data_dir)).select("feature", "psi", "status")


def drift_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall drift verdict and advice."""
    return drift.drift_verdict(drift.drift_status(_psi(spark, data_dir)))


def write_report(statuses: DataFrame, root: str) -> DataFrame:
    """Write the JSON drift report below ``root``, replacing the previous one, and read it back."""
    path = f"{root}/monitoring/drift_report"
    drift.drift_report(statuses).coalesce(1).write.mode("overwrite").text(path)
    return statuses.sparkSession.read.text(path).withColumnRenamed("value", "report")


def drift_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The JSON drift report as one row, also kept as a file below ``root``."""
    return write_report(drift.drift_status(_psi(spark, data_dir)), root or run_folder(spark, "drift-report"))


def approx_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI and status per feature with sketch-based edges."""
    return drift.drift_status(_psi(spark, data_dir, approximate=True)).select(
        "feature", "psi", "n_edges", "status")


def monitor_feature_drift(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """PSI, status and overall verdict per feature; writes the report file below ``root``."""
    checkpoint_root(spark)
    # One row per feature, used for the report and the result.
    statuses = drift.drift_status(_psi(spark, data_dir)).checkpoint()
    write_report(statuses, root or run_folder(spark, "drift"))
    return drift.monitor_rows(statuses).select(
        "feature", "psi", "n_edges", "status", "overall", "recommendation")


def check_scoring_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation of each logged scoring request."""
    return _checked_requests(spark, data_dir).select(
        "request_id", "valid", "reason", *FEATURES)


def champion_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest registry record's version and recorded AUC."""
    return registry.champion_auc(read_table(spark, data_dir, "model_metrics"))


def promotion_decision(spark: SparkSession, data_dir: str, challenger_auc: float = 0.70) -> DataFrame:
    """Decision for a challenger AUC against the recorded champion."""
    return registry.promotion_decision(
        registry.champion_auc(read_table(spark, data_dir, "model_metrics")), challenger_auc)


def promotion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry replayed as successive challengers."""
    return registry.promotion_history(spark, read_table(spark, data_dir, "model_metrics"))


def _dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_dataset(read_table(spark, data_dir, "shop_orders"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per churn class, total and churn rate."""
    return explore.class_balance(_dataset(spark, data_dir))


def class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-gap density histogram per churn class."""
    return explore.class_histogram(_dataset(spark, data_dir))


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each feature with the churn label."""
    return explore.label_correlations(_dataset(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five churn dataset rows by customer id."""
    return explore.preview_rows(_dataset(spark, data_dir))


def churn_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance, histograms and correlations of the churn dataset in one table."""
    return explore.churn_exploration(_dataset(spark, data_dir))
