"""Model jobs: split, rebalance, train, evaluate, save, score, retrain and promote.

Training follows one recipe everywhere: an exact stratified 75/25 split of
the churn dataset (seed 42), SMOTE on the training rows only, a forest of
200 trees, and evaluation on the untouched test rows, where a row is
predicted churned when its probability is above 0.5.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.operators import metrics, registry, sampling, scoring
from ordertide.operators import model as forest
from ordertide.operators.features import FEATURES, LABEL, churn_dataset, complete_training_rows, customer_features
from ordertide.operators.next_basket import predict_next_baskets
from ordertide.operators.smote import smote_oversample as smote
from ordertide.session import checkpoint_root, run_folder
from ordertide.sources.store import read_if_written
from ordertide.sources.tables import read_table, table_path


@dataclass
class TrainingSettings:
    num_trees: int = 200
    seed: int = 42
    max_depth: int = 12
    test_share: float = 0.25
    neighbours: int = 5
    forest_seed: int | None = None  # ``seed`` unless given


def _dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_dataset(read_table(spark, data_dir, "shop_orders"))


def split_dataset(dataset: DataFrame, settings: TrainingSettings) -> tuple[DataFrame, DataFrame]:
    """Train and test rows of the stratified split, materialised once."""
    split = sampling.stratified_split(dataset, LABEL, settings.test_share, settings.seed).checkpoint()
    return (split.where(F.col("split") == "train").drop("split"),
            split.where(F.col("split") == "test").drop("split"))


def _fit(rows: DataFrame, settings: TrainingSettings):
    gathered = forest.gather_for_training(rows.select(*FEATURES, LABEL))
    return forest.train_forest(gathered, FEATURES, LABEL, num_trees=settings.num_trees,
                               seed=settings.seed if settings.forest_seed is None else settings.forest_seed,
                               max_depth=settings.max_depth)


def _evaluate(model, test: DataFrame) -> DataFrame:
    scored = scoring.churn_probability(model, test).select("churn_probability", LABEL).checkpoint()
    auc = metrics.roc_auc(scored, "churn_probability", LABEL).select("auc")
    recall = metrics.recall_of(metrics.confusion_matrix(scored, "churn_probability", LABEL))
    return auc.unionByName(recall.select(F.lit(None).cast("double").alias("auc"), "recall"),
                           allowMissingColumns=True)


def _one_row(parts: DataFrame) -> dict:
    return parts.agg(F.max("auc").alias("auc"), F.max("recall").alias("recall")).first().asDict()


def train_and_evaluate(dataset: DataFrame, settings: TrainingSettings,
                       with_baseline: bool = True, parallel_fits: bool = True) -> tuple[object, dict]:
    """Split, fit the baseline and the rebalanced forest, evaluate on the test rows.

    Returns the final model and a metrics dict (``auc``, ``recall``,
    ``baseline_recall``, ``n_train``, ``n_test``); only these few numbers
    reach the driver.
    """
    train, test = split_dataset(dataset, settings)
    counts = (train.select(F.lit(1).alias("_train")).unionByName(test.select(F.lit(0).alias("_train")))
              .agg(F.sum("_train").alias("n_train"), F.sum(1 - F.col("_train")).alias("n_test")).first())
    result = {"n_train": int(counts["n_train"] or 0), "n_test": int(counts["n_test"] or 0)}

    def baseline() -> dict:
        return {"baseline_recall": _one_row(_evaluate(_fit(train, settings), test))["recall"]}

    def rebalanced():
        balanced = smote(train, FEATURES, LABEL, settings.neighbours, settings.seed).checkpoint()
        final = _fit(balanced, settings)
        return final, _one_row(_evaluate(final, test))

    if parallel_fits:
        # The two fits are independent Spark jobs; submitting them from two
        # threads lets the scheduler run their stages side by side.
        from concurrent.futures import ThreadPoolExecutor
        with ThreadPoolExecutor(max_workers=2) as pool:
            base_future = pool.submit(baseline) if with_baseline else None
            final, scores = pool.submit(rebalanced).result()
            if base_future is not None:
                result.update(base_future.result())
    else:
        if with_baseline:
            result.update(baseline())
        final, scores = rebalanced()
    result.update(scores)
    return final, result


# Where this process saved a model, by application and input folder.
_SAVED: dict[tuple[str, str], str] = {}


def train_churn_model_at(spark: SparkSession, dataset: DataFrame, model_path: str,
                         settings: TrainingSettings | None = None) -> DataFrame:
    """Train, evaluate and save the churn model at ``model_path``; one metrics row."""
    settings = settings or TrainingSettings()
    checkpoint_root(spark)
    model, m = train_and_evaluate(dataset, settings)
    saved = {"auc": round(m["auc"], 4) if m["auc"] is not None else None,
             "recall": round(m["recall"], 4), "baseline_recall": round(m["baseline_recall"], 4),
             "n_train": m["n_train"]}
    forest.save_model(spark, model, model_path, FEATURES, saved)
    return spark.createDataFrame(
        [(m["auc"], m["recall"], m["baseline_recall"], m["n_train"], m["n_test"])],
        "auc double, recall double, baseline_recall double, n_train bigint, n_test bigint")


def train_churn_model(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Train the churn model on the order history in ``data_dir`` and save it."""
    path = f"{root or run_folder(spark, 'model')}/models/churn"
    out = train_churn_model_at(spark, _dataset(spark, data_dir), path)
    _SAVED[(spark.sparkContext.applicationId, data_dir)] = path
    return out


def saved_model_path(spark: SparkSession, data_dir: str) -> str:
    """The model trained on ``data_dir`` in this session, training it if needed."""
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _SAVED:
        train_churn_model(spark, data_dir)
    return _SAVED[key]


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or test for each churn dataset row."""
    return sampling.stratified_split(_dataset(spark, data_dir)).select("user_id", LABEL, "split")


def cap_sample(spark: SparkSession, data_dir: str, n: int = 100000) -> DataFrame:
    """The churn dataset capped at ``n`` repeatably drawn rows."""
    return sampling.cap_sample(_dataset(spark, data_dir), n)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the split plus synthetic minority rows."""
    checkpoint_root(spark)
    train, _ = split_dataset(_dataset(spark, data_dir), TrainingSettings())
    return smote(train, FEATURES, LABEL).select("user_id", *FEATURES, LABEL, "synthetic")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors and labels of the churn dataset."""
    return forest.feature_matrix(_dataset(spark, data_dir))


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest on the rebalanced training rows; report its feature importances."""
    checkpoint_root(spark)
    settings = TrainingSettings()
    train, _ = split_dataset(_dataset(spark, data_dir), settings)
    model = _fit(smote(train, FEATURES, LABEL).checkpoint(), settings)
    rows = [(f, v, settings.num_trees) for f, v in forest.feature_importances(model)]
    return spark.createDataFrame(rows, "feature string, importance double, num_trees int")


def compare_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recall of the churn class without and with oversampling."""
    checkpoint_root(spark)
    _, m = train_and_evaluate(_dataset(spark, data_dir), TrainingSettings())
    return spark.createDataFrame([(m["baseline_recall"], m["recall"], m["n_test"])],
                                 "recall_without double, recall_with double, n_test bigint")


def score_dataset(spark: SparkSession, dataset: DataFrame, model_path: str) -> DataFrame:
    """Score churn dataset rows with a saved model."""
    model, feature_order, _ = forest.load_model(spark, model_path)
    rows = dataset.select("user_id", *[F.col(c).cast("double").alias(c) for c in feature_order])
    return scoring.score_rows(model, rows, ["user_id"])


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability, at-risk flag and action for every churn dataset row."""
    return score_dataset(spark, _dataset(spark, data_dir), saved_model_path(spark, data_dir))


def retention_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer scored on their history up to now, with the retention action.

    Unlike ``score_customers``, the features include the latest order, so offers
    reach those about to lapse.
    """
    model, order, _ = forest.load_model(spark, saved_model_path(spark, data_dir))
    rows = customer_features(read_table(spark, data_dir, "shop_orders"))
    scored = scoring.score_rows(model, rows.withColumns({c: F.col(c).cast("double") for c in order}),
                                ["user_id", *FEATURES])
    return scored.withColumn("n_gaps", F.col("n_gaps").cast("bigint"))


def feature_losses(spark: SparkSession, test: DataFrame, model_path: str, seed: int = 42) -> DataFrame:
    """What the saved model's AUC loses when one feature's values are shuffled among the test rows.

    The rows are put in a random order, and each takes the shuffled value from the next one.
    """
    model, order, _ = forest.load_model(spark, model_path)
    rows = sampling.number_rows(test.select(LABEL, *[F.col(c).cast("double").alias(c) for c in order]), seed).checkpoint()
    previous = F.when(F.col("position") == 0, rows.count()).otherwise(F.col("position")) - 1
    donors = rows.select(previous.alias("position"), F.struct(*order).alias("donor"))

    def features(shuffled: str | None):
        return F.struct(F.lit(shuffled).alias("shuffled"),
                        *[(F.col(f"donor.{c}") if c == shuffled else F.col(c)).alias(c) for c in order])

    variants = (rows.join(donors, "position")
                .select(LABEL, F.inline(F.array(features(None), *[features(c) for c in order]))))
    scored = scoring.churn_probability(model, variants).select("shuffled", LABEL, "churn_probability").checkpoint()

    def auc(shuffled: str | None) -> float | None:
        part = scored.where(F.col("shuffled").eqNullSafe(F.lit(shuffled)))
        return metrics.roc_auc(part, "churn_probability", LABEL).first()["auc"]

    whole = auc(None)
    losses = spark.createDataFrame([(c, whole, auc(c)) for c in order], "feature string, auc double, shuffled_auc double")
    # One row per feature.
    largest = Window.orderBy(F.desc("auc_drop"), "feature")
    return (losses.withColumn("auc_drop", F.col("auc") - F.col("shuffled_auc"))
            .withColumn("rank", F.row_number().over(largest)))


def explain_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature matters to the saved model, measured on its hold-out."""
    path = saved_model_path(spark, data_dir)
    _, test = split_dataset(_dataset(spark, data_dir), TrainingSettings())
    return feature_losses(spark, test, path)


def calibrate(spark: SparkSession, test: DataFrame, model_path: str) -> DataFrame:
    """Correct the saved model's probabilities to the churn rates among ``test`` rows.

    The correction never falls as the probability rises and is the closest such one
    by squared error.  It is stored with the model version that it corrects.
    """
    version = forest.current_version(spark, model_path)
    model, order = forest.load_version(model_path, version)
    scored = scoring.churn_probability(model, test.select(LABEL, *[F.col(c).cast("double").alias(c) for c in order]))
    rates = (scored.groupBy(F.col("churn_probability").alias("probability"))
             .agg(F.count(F.lit(1)).alias("row_count"), F.sum(LABEL).alias("churned"))
             .withColumns({"rate": F.col("churned") / F.col("row_count"), "weight": F.col("row_count").cast("double")})
             .checkpoint())
    correction = IsotonicRegression(featuresCol="probability", labelCol="rate", weightCol="weight",
                                    predictionCol="calibrated").fit(rates)
    correction.write().overwrite().save(f"{model_path}/calibration/version={version}")
    return correction.transform(rates).select("probability", "row_count", "churned", "calibrated")


def load_calibration(spark: SparkSession, model_path: str) -> IsotonicRegressionModel:
    """The stored correction of the model in charge; it turns ``probability`` into ``calibrated``."""
    return IsotonicRegressionModel.load(f"{model_path}/calibration/version={forest.current_version(spark, model_path)}")


def calibrate_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of the saved model beside the churn rates really seen on its hold-out.

    Training on balanced classes inflates them.
    """
    path = saved_model_path(spark, data_dir)
    _, test = split_dataset(_dataset(spark, data_dir), TrainingSettings())
    return calibrate(spark, test, path)


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the dataset with the saved model and again with a fresh load of it.

    One row per churn dataset row: both probabilities and whether they are
    identical.  Each row passes through both models in one pass (the
    second model's stages run on the first's output), so no join is needed.
    """
    path = saved_model_path(spark, data_dir)
    first, order, _ = forest.load_model(spark, path)
    second, _, _ = forest.load_model(spark, path)
    rows = _dataset(spark, data_dir).select("user_id", *[F.col(c).cast("double") for c in order])
    once = scoring.churn_probability(first, rows).select(
        "user_id", *order, F.col("churn_probability").alias("p_saved"))
    twice = scoring.churn_probability(second, once).select(
        "user_id", "p_saved", F.col("churn_probability").alias("p_reloaded"))
    return twice.withColumn("identical", F.col("p_saved") == F.col("p_reloaded"))


def next_version(registry_df: DataFrame) -> DataFrame:
    return registry_df.agg((F.coalesce(F.max("version_id"), F.lit(0)) + 1).alias("version_id"))


def retrain_and_promote_at(spark: SparkSession, dataset: DataFrame, registry_df: DataFrame,
                           root: str, source: str = "warehouse",
                           settings: TrainingSettings | None = None,
                           tolerance: float = registry.TOLERANCE) -> DataFrame:
    """Fit a challenger and promote it over the recorded champion AUC.

    The champion is never rescored.  On promotion the model is saved below
    ``root/models/churn`` and a metrics record is appended to the registry
    at ``root/models/registry``; every run appends a line to the decision
    log ``root/models/decision_log`` (CSV: time, source, both AUCs to 4
    places with the champion blank when there is none, decision).
    """
    settings = settings or TrainingSettings()
    checkpoint_root(spark)
    rows = complete_training_rows(dataset)
    model, m = train_and_evaluate(rows, settings, with_baseline=False)
    champion = registry.champion_auc(registry_df)
    decision = registry.promotion_decision(champion, float(m["auc"]), tolerance).first()
    now = datetime.datetime.now(datetime.timezone.utc)
    if decision["decision"] == registry.PROMOTED:
        record = {"auc": round(m["auc"], 4), "recall": round(m["recall"], 4), "source": source,
                  "date": now.date().isoformat()}
        forest.save_model(spark, model, f"{root}/models/churn", FEATURES, record)
        import json
        entry = (next_version(registry_df)
                 .select("version_id", F.lit(now).alias("saved_at"),
                         F.lit(source).alias("source"), F.lit(json.dumps(record)).alias("metrics")))
        entry.write.mode("append").parquet(f"{root}/models/registry")
    champ = decision["auc_champion"]
    log = spark.createDataFrame(
        [(now.isoformat(timespec="seconds"), source, f"{m['auc']:.4f}",
          "" if champ is None else f"{champ:.4f}", decision["decision"])],
        "date string, source string, auc_challenger string, auc_champion string, decision string")
    log.coalesce(1).write.mode("append").option("header", True).csv(f"{root}/models/decision_log")
    return spark.createDataFrame([(float(m["auc"]), champ, decision["decision"])],
                                 "auc_challenger double, auc_champion double, decision string")


def retrain_and_promote(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Retrain on the order history and decide against the registry's champion.

    The registry is the ``model_metrics`` table and what earlier runs promoted below ``root``.
    """
    root = root or run_folder(spark, "retrain")
    records = read_table(spark, data_dir, "model_metrics")
    promoted = read_if_written(spark, f"{root}/models/registry")
    if promoted is not None:
        records = records.unionByName(promoted)
    return retrain_and_promote_at(spark, _dataset(spark, data_dir), records, root)


def score_request_frame(spark: SparkSession, requests: DataFrame, model_path: str) -> tuple[DataFrame, DataFrame]:
    """Scored valid requests and the rejected ones with their reason."""
    model, order, _ = forest.load_model(spark, model_path)
    checked = scoring.check_scoring_input(requests)
    valid = checked.where(F.col("valid")).select("request_id", *[F.col(c).cast("double") for c in order])
    rejected = checked.where(~F.col("valid")).select("request_id", "received_at", "reason", "body")
    return scoring.score_rows(model, valid, ["request_id"]), rejected


def score_request_log(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Score every valid logged request; rejected requests are written with their reason."""
    path = saved_model_path(spark, data_dir)
    root = root or run_folder(spark, "score-log")
    scored, rejected = score_request_frame(spark, read_table(spark, data_dir, "score_requests"), path)
    rejected.write.mode("overwrite").parquet(f"{root}/scoring/rejected")
    return scored


def score_request_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Score the request log read as a stream; returns everything scored."""
    from ordertide.streaming import score_stream
    path = saved_model_path(spark, data_dir)
    root = root or run_folder(spark, "score-stream")
    source = table_path(data_dir, "score_requests")
    score_stream.score_requests(spark, source[:-1] + "[" + source[-1] + "]", path, root)
    return score_stream.read_scored(spark, root)


def next_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of their earlier products customers will buy in their next order, to fill the next box."""
    checkpoint_root(spark)
    return predict_next_baskets(*[read_table(spark, data_dir, name) for name in (
        "shop_orders", "order_lines_prior", "order_lines_train", "products")])
