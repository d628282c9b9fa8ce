-- Company profiles whose reviewed postings carry both labels.
WITH p AS (SELECT DISTINCT ON (job_id) job_id, company_profile, fraudulent FROM postings
           WHERE fraudulent IN (0, 1) AND company_profile IS NOT NULL AND company_profile <> '')
SELECT company_profile, CAST(count(*) AS BIGINT) AS postings,
       CAST(count(*) FILTER (WHERE fraudulent = 0) AS BIGINT) AS genuine,
       CAST(count(*) FILTER (WHERE fraudulent = 1) AS BIGINT) AS fake,
       min(job_id) AS first_job_id
FROM p GROUP BY company_profile
HAVING count(*) FILTER (WHERE fraudulent = 0) > 0 AND count(*) FILTER (WHERE fraudulent = 1) > 0
