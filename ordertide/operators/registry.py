"""Model registry: the champion's recorded AUC and promotion decisions.

The registry holds one metrics record (JSON text) per saved model version.
The champion's AUC is read from its record, never recomputed: rescoring a
saved model on a new split could reuse its own training rows and overstate
it.  A challenger is promoted when there is no champion or its AUC is at
least the champion's minus a tolerance (0.01); the bar then moves to the
challenger's AUC, which may be lower than before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PROMOTED, REJECTED, SKIPPED = "promoted", "rejected", "skipped"
TOLERANCE = 0.01


def recorded_auc(metrics: Column) -> Column:
    """AUC in a metrics record: the first key, in written order, naming 'auc'.

    The key must contain 'auc' in any case and hold a JSON number (not text
    or boolean) with ``0 < v <= 1``.  NULL when the record is NULL, not a
    JSON object, or no key qualifies.  Parsing to ``map<string, variant>``
    keeps the written key order and each value's JSON type.
    """
    fields = F.from_json(metrics, "map<string,variant>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # The parser stops behind the object; in brackets, text that follows it is an error.
    whole = F.try_parse_json(F.concat(F.lit("["), metrics, F.lit("]"))).isNotNull()
    entries = F.map_entries(F.when(whole, fields))

    def qualifies(e):
        kind = F.schema_of_variant(e["value"])
        number = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
        v = F.try_variant_get(e["value"], "$", "double")
        return F.lower(e["key"]).contains("auc") & number & (v > 0) & (v <= 1)

    first = F.get(F.filter(entries, qualifies), 0)
    return F.try_variant_get(first["value"], "$", "double")


def champion_auc(registry: DataFrame) -> DataFrame:
    """One row: the latest record's version and recorded AUC.

    Latest is the greatest ``saved_at``, ties to the highest ``version_id``;
    ``max_by`` finds it as a partial aggregate.  With no records, one row of
    NULLs.
    """
    latest = registry.agg(F.max_by(F.struct("version_id", "metrics"),
                                   F.struct("saved_at", "version_id")).alias("r"))
    return latest.select(F.col("r.version_id").alias("version_id"),
                         recorded_auc(F.col("r.metrics")).alias("auc"))


def decide(challenger: Column, champion: Column, tolerance: float = TOLERANCE) -> Column:
    return (F.when(champion.isNull(), F.lit(PROMOTED))
            .when(challenger >= champion - tolerance, F.lit(PROMOTED))
            .otherwise(F.lit(REJECTED)))


def promotion_decision(champion: DataFrame, challenger_auc: float | Column,
                       tolerance: float = TOLERANCE) -> DataFrame:
    """One row: challenger AUC, champion AUC (NULL if none) and the decision."""
    chal = challenger_auc if isinstance(challenger_auc, Column) else F.lit(float(challenger_auc))
    return champion.select(chal.cast("double").alias("auc_challenger"),
                           F.col("auc").alias("auc_champion"),
                           decide(chal, F.col("auc"), tolerance).alias("decision"))


def promotion_history(spark: SparkSession, registry: DataFrame,
                      tolerance: float = TOLERANCE) -> DataFrame:
    """Replay the registry in save order as successive challengers.

    Each record's AUC is compared with the champion at that point; a
    promotion moves the champion to that AUC.  Because each decision
    depends on the previous promotion, the replay is a recursive query that
    advances one record per step over the numbered registry (identical
    repeated records are processed once each).  A record without a usable
    AUC is skipped and leaves the champion unchanged.
    """
    numbered = (registry.select("version_id", "saved_at",
                                recorded_auc(F.col("metrics")).alias("auc"))
                .withColumn("seq", F.row_number().over(Window.orderBy("saved_at", "version_id"))))
    # Every recursion step reads the numbered registry: materialise it once
    # (parsing each record's JSON a single time) in the checkpoint folder.
    from ordertide.session import checkpoint_root
    checkpoint_root(spark)
    numbered = numbered.checkpoint()
    numbered.createOrReplaceTempView("registry_sequence")
    # One recursion step per record: lift the default depth limit.
    spark.conf.set("spark.sql.cteRecursionLevelLimit", "-1")
    return spark.sql(f"""
        WITH RECURSIVE replay (seq, version_id, saved_at, auc, champion_before, decision, champion_after) AS (
          SELECT seq, version_id, saved_at, auc, CAST(NULL AS DOUBLE),
                 CASE WHEN auc IS NULL THEN '{SKIPPED}' ELSE '{PROMOTED}' END,
                 auc
          FROM registry_sequence WHERE seq = 1
          UNION ALL
          SELECT n.seq, n.version_id, n.saved_at, n.auc, r.champion_after,
                 CASE WHEN n.auc IS NULL THEN '{SKIPPED}'
                      WHEN r.champion_after IS NULL OR n.auc >= r.champion_after - {tolerance} THEN '{PROMOTED}'
                      ELSE '{REJECTED}' END,
                 CASE WHEN n.auc IS NOT NULL
                       AND (r.champion_after IS NULL OR n.auc >= r.champion_after - {tolerance})
                      THEN n.auc ELSE r.champion_after END
          FROM replay r JOIN registry_sequence n ON n.seq = r.seq + 1
        )
        SELECT version_id, saved_at, auc, champion_before, decision FROM replay ORDER BY seq
    """)
