-- Waiting time of requests per batch of the streamed scorer.
WITH waits AS (
  SELECT l.batch_id, l.request_id, epoch_us(min(l.scored_at)) - epoch_us(min(r.received_at)) AS waited
  FROM score_log l JOIN score_requests r ON l.request_id = r.request_id GROUP BY 1, 2)
SELECT batch_id, count(*) AS requests, avg(waited) / 1e6 AS mean_seconds, max(waited) / 1e6 AS max_seconds
FROM waits GROUP BY batch_id
