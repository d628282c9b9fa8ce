-- Postings per review status, always four rows.
WITH p AS (SELECT DISTINCT ON (job_id) job_id, fraudulent FROM postings),
s AS (
  SELECT CASE WHEN fraudulent IS NULL THEN 'unreviewed' WHEN fraudulent = 0 THEN 'genuine'
              WHEN fraudulent = 1 THEN 'fake' ELSE 'invalid' END AS status
  FROM p)
SELECT t.status, CAST(count(s.status) AS BIGINT) AS postings
FROM (VALUES ('genuine'), ('fake'), ('unreviewed'), ('invalid')) AS t(status)
LEFT JOIN s ON s.status = t.status
GROUP BY t.status
