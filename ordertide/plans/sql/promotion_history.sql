-- The registry replayed in save order; the champion moves after each promotion.
WITH RECURSIVE rec AS (
  SELECT version_id, saved_at, metrics,
         CASE WHEN coalesce(try(json_type(metrics)) = 'OBJECT', false)
                   AND NOT regexp_matches(metrics, '[:\[,]\s*-?(NaN|Infinity)') THEN metrics END AS obj
  FROM model_metrics),
aucs AS (
  SELECT version_id, saved_at,
         (SELECT CAST(json_extract_string(obj, '$."' || k || '"') AS DOUBLE)
          FROM (SELECT unnest(json_keys(obj)) AS k, generate_subscripts(json_keys(obj), 1) AS i) keys
          WHERE lower(k) LIKE '%auc%'
            AND json_type(obj, '$."' || k || '"') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            AND CAST(json_extract_string(obj, '$."' || k || '"') AS DOUBLE) > 0
            AND CAST(json_extract_string(obj, '$."' || k || '"') AS DOUBLE) <= 1
          ORDER BY i LIMIT 1) AS auc
  FROM rec),
seqd AS (SELECT row_number() OVER (ORDER BY saved_at, version_id) AS seq, version_id, saved_at, auc FROM aucs),
replay AS (
  SELECT seq, version_id, saved_at, auc, CAST(NULL AS DOUBLE) AS champion_before,
         CASE WHEN auc IS NULL THEN 'skipped' ELSE 'promoted' END AS decision, auc AS champion_after
  FROM seqd WHERE seq = 1
  UNION ALL
  SELECT n.seq, n.version_id, n.saved_at, n.auc, r.champion_after,
         CASE WHEN n.auc IS NULL THEN 'skipped'
              WHEN r.champion_after IS NULL OR n.auc >= r.champion_after - 0.01 THEN 'promoted' ELSE 'rejected' END,
         CASE WHEN n.auc IS NOT NULL AND (r.champion_after IS NULL OR n.auc >= r.champion_after - 0.01)
              THEN n.auc ELSE r.champion_after END
  FROM replay r JOIN seqd n ON n.seq = r.seq + 1)
SELECT version_id, saved_at, auc, champion_before, decision FROM replay ORDER BY seq
