-- Descriptions shared by two or more postings, with first id and label mix.
WITH p AS (SELECT DISTINCT ON (job_id) job_id, description, fraudulent FROM postings
           WHERE description IS NOT NULL AND description <> '')
SELECT description, CAST(count(*) AS BIGINT) AS postings, min(job_id) AS first_job_id,
       CAST(count(*) FILTER (WHERE fraudulent = 1) AS BIGINT) AS fake,
       CAST(count(*) FILTER (WHERE fraudulent = 0) AS BIGINT) AS genuine,
       CAST(count(*) FILTER (WHERE fraudulent IS NULL) AS BIGINT) AS unreviewed
FROM p GROUP BY description HAVING count(*) >= 2
