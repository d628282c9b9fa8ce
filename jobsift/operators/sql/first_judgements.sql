-- Stand-in verdicts of the five lowest job ids, numbered from 1.
WITH p AS (SELECT DISTINCT ON (job_id) job_id, fraudulent FROM postings)
SELECT CAST(row_number() OVER (ORDER BY job_id) AS INTEGER) AS element, job_id,
       CAST(CASE WHEN fraudulent = 0 THEN 1 WHEN fraudulent = 1 THEN 0 END AS INTEGER)
         AS judgement
FROM p ORDER BY job_id LIMIT 5
