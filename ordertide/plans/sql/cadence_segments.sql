-- Cadence segment of each customer with a gap.
WITH m AS (
  SELECT "partition", "offset", "timestamp", try(decode(value)) AS txt FROM order_messages),
p AS (
  SELECT *, coalesce(try(json_valid(txt)) AND try(json_type(txt)) = 'OBJECT'
                     AND NOT regexp_matches(txt, '[:\[,]\s*-?(NaN|Infinity)'), false) AS readable
  FROM m),
v AS (
  SELECT *,
    CASE WHEN NOT readable THEN 'unreadable_json'
         WHEN coalesce(json_type(txt, '$.user_id') NOT IN ('BIGINT', 'UBIGINT'), true) THEN 'invalid_user_id'
         WHEN coalesce(json_type(txt, '$.order_number') NOT IN ('BIGINT', 'UBIGINT')
                       OR TRY_CAST(json_extract_string(txt, '$.order_number') AS BIGINT) NOT BETWEEN 1 AND 2147483647,
                       true) THEN 'invalid_order_number'
         WHEN coalesce(json_type(txt, '$.days_since_prior_order'), 'NULL') <> 'NULL'
              AND NOT coalesce(json_type(txt, '$.days_since_prior_order') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                               AND CAST(json_extract_string(txt, '$.days_since_prior_order') AS DOUBLE) BETWEEN 0 AND 365,
                               false) THEN 'gap_out_of_range'
    END AS reason
  FROM p),
ok AS (
  SELECT CAST(json_extract_string(txt, '$.user_id') AS BIGINT) AS user_id,
         CAST(json_extract_string(txt, '$.order_number') AS INTEGER) AS order_number,
         CAST(json_extract_string(txt, '$.days_since_prior_order') AS DECIMAL(18,6)) AS gap
  FROM v WHERE reason IS NULL),
state AS (
  SELECT user_id, count(*) AS order_count, max(order_number) AS last_order_number,
         CAST(coalesce(sum(gap), 0) AS DECIMAL(28,6)) AS gap_sum, count(gap) AS gap_count
  FROM ok GROUP BY user_id)
SELECT user_id, CASE WHEN gap_sum <= 10 * gap_count THEN 'frequent' WHEN gap_sum <= 25 * gap_count THEN 'regular' ELSE 'at_risk' END AS segment FROM state WHERE gap_count > 0
