-- One row per posting with how often it was delivered.
WITH n AS (SELECT job_id, count(*) AS deliveries FROM postings GROUP BY job_id)
SELECT p.*, CAST(n.deliveries AS BIGINT) AS deliveries
FROM (SELECT DISTINCT ON (job_id) * FROM postings) AS p JOIN n USING (job_id)
