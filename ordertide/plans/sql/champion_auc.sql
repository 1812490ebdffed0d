-- Recorded AUC of the latest registry record (latest save, then highest version).
WITH rec AS (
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
  FROM rec)
SELECT version_id, auc FROM aucs ORDER BY saved_at DESC, version_id DESC LIMIT 1
