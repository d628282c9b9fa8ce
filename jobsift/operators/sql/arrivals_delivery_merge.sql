-- What each monthly delivery of the feed changes in the postings table.
WITH a AS (SELECT DISTINCT ON (arrival_id) *,
                  CAST(date_trunc('month', received_at AT TIME ZONE 'UTC') AS DATE) AS month
           FROM posting_arrivals),
v AS (
  SELECT DISTINCT job_id, 0 AS revision, 0 AS source, NULL::TIMESTAMPTZ AS received_at,
         NULL::BIGINT AS arrival_id, 'upsert' AS action, DATE '0001-01-01' AS month
  FROM postings
  UNION ALL
  SELECT job_id, revision, 1, received_at, arrival_id, action, month FROM a),
m AS (SELECT month, count(*) AS messages FROM a GROUP BY month),
after_each AS (
  SELECT m.month, v.job_id, v.action <> 'withdraw' AS is_open, v.arrival_id,
         v.month = m.month AS is_new
  FROM m JOIN v ON v.month <= m.month
  QUALIFY row_number() OVER (PARTITION BY m.month, v.job_id
                             ORDER BY v.revision DESC, v.source DESC, v.received_at DESC NULLS LAST,
                                      v.arrival_id DESC NULLS LAST) = 1),
steps AS (
  SELECT *, coalesce(lag(is_open) OVER (PARTITION BY job_id ORDER BY month),
                     job_id IN (SELECT job_id FROM postings)) AS was_open
  FROM after_each)
SELECT steps.month AS delivery, any_value(messages) AS messages,
       count(*) FILTER (is_open AND NOT was_open) AS added,
       count(*) FILTER (was_open AND NOT is_open) AS removed,
       count(*) FILTER (is_open AND was_open AND is_new) AS replaced,
       count(*) FILTER (is_open) AS postings
FROM steps JOIN m USING (month)
GROUP BY steps.month
