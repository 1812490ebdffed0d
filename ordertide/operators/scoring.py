"""Scoring inputs and outputs: request validation, the at-risk rule, model scoring.

A scoring request carries the five churn features as a JSON object.  The
integer feature ``n_gaps`` may be written as a whole float (``3.0``) or as
text holding a number; the four gap features may be numbers or numeric
text.  NULL, booleans, other text, nested values and missing fields are
rejected, as is a body that is not a JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.operators.features import FEATURES
from ordertide.operators.forest_scores import forest_probability

UNREADABLE_BODY = "unreadable_body"
OFFER_PAUSE, NO_ACTION = "offer_pause", "none"


# A cast alone would also accept type suffixes and hexadecimal numbers.
_DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _numeric_value(node: Column) -> Column:
    """A JSON node as a finite double when it is a number or numeric text, else NULL."""
    kind = F.schema_of_variant(node)
    is_number = (kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                 | kind.startswith("DECIMAL"))
    text = F.trim(F.try_variant_get(node, "$", "string"))
    value = (F.when(is_number, F.try_variant_get(node, "$", "double"))
             .when(kind == "STRING", F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def check_scoring_input(requests: DataFrame, body: str = "body") -> DataFrame:
    """Judge each request body; add ``valid``, ``reason`` and the typed features.

    ``reason`` is the first failure: ``unreadable_body`` when the body is not
    a JSON object, then ``invalid_<field>`` for the first of ``n_gaps,
    gap_mean, gap_std, gap_max, gap_min`` that is missing, null, boolean or
    not numeric; ``n_gaps`` must also be whole.  No range checks apply.  The
    features are filled only on valid rows.

    The body is parsed once, in brackets, so that text behind the object makes
    it unreadable; only the five fields are read, so others may repeat.  The verdict and the typed
    features come out of a one-element ``inline`` generator, so a later
    filter on ``valid`` stays above it rather than being pushed down with
    the whole parse inlined into it.
    """
    cols = requests.columns
    listed = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")),
                         f"array<struct<{', '.join(f'{f}: variant' for f in FEATURES)}>>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    parsed = requests.withColumn("_v", listed)
    is_object = F.coalesce((F.size("_v") == 1) & F.get("_v", F.lit(0)).isNotNull()
                           & F.col(body).rlike(r"^\s*\{"), F.lit(False))
    # Typed values in a projection, where repeated subexpressions are computed once.
    parsed = parsed.select(*cols, is_object.alias("_object"), *[
        _numeric_value(F.get("_v", F.lit(0))[f]).alias(f"_{f}")
        for f in FEATURES])
    reason = F.when(~F.col("_object"), F.lit(UNREADABLE_BODY))
    for f in FEATURES:
        ok = F.col(f"_{f}").isNotNull()
        if f == "n_gaps":
            ok = ok & (F.col("_n_gaps") == F.floor(F.col("_n_gaps")))
        reason = reason.when(~F.coalesce(ok, F.lit(False)), F.lit(f"invalid_{f}"))
    verdict = F.struct(reason.alias("reason"), *[F.col(f"_{f}").alias(f"_{f}") for f in FEATURES])
    out = parsed.select(*cols, F.inline(F.array(verdict)))
    valid = F.col("reason").isNull()
    typed = [F.when(valid, F.col(f"_{f}").cast("bigint" if f == "n_gaps" else "double")).alias(f)
             for f in FEATURES]
    return out.select(*cols, valid.alias("valid"), "reason", *typed)


def valid_features(checked: DataFrame) -> DataFrame:
    """The five typed features of the valid requests (one row per logged request)."""
    return checked.where(F.col("valid")).select(*FEATURES)


def recommend_action(scored: DataFrame, probability: str = "churn_probability",
                     threshold: float = 0.5) -> DataFrame:
    """Add ``at_risk`` (probability at or above the threshold) and ``action``.

    The comparison is on the unrounded probability; a NULL probability gives
    a NULL flag and action.
    """
    p = F.col(probability)
    at_risk = F.when(p.isNotNull(), p >= threshold)
    return (scored.withColumn("at_risk", at_risk)
            .withColumn("action", F.when(at_risk, F.lit(OFFER_PAUSE))
                        .when(~at_risk, F.lit(NO_ACTION))))


def churn_probability(model, df: DataFrame) -> DataFrame:
    """Apply a fitted churn pipeline; adds ``churn_probability`` (class 1)."""
    return df.withColumn("churn_probability", forest_probability(df.sparkSession, model))


def score_rows(model, df: DataFrame, keep: list[str]) -> DataFrame:
    """Score rows with the model: ``keep`` columns, probability, flag and action."""
    scored = churn_probability(model, df).select(*keep, "churn_probability")
    return recommend_action(scored)


def request_latency(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Seconds from receipt to scoring per batch: requests, mean and highest.

    A request counts once per batch, at its earliest scoring there; log rows of
    unknown requests are left out.
    """
    scored = log.groupBy("batch_id", "request_id").agg(F.min("scored_at").alias("scored_at"))
    received = requests.groupBy("request_id").agg(F.min("received_at").alias("received_at"))
    waited = F.unix_micros("scored_at") - F.unix_micros("received_at")
    return (scored.join(received, "request_id")
            .groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("requests"), (F.avg(waited) / 1e6).alias("mean_seconds"),
                 (F.max(waited) / 1e6).alias("max_seconds")))
