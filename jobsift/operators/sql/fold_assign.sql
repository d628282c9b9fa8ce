-- Stable folds of reviewed postings from the MD5 of the description.
WITH p AS (SELECT DISTINCT ON (job_id) job_id, description, fraudulent FROM postings
           WHERE fraudulent IS NOT NULL)
SELECT job_id,
       CAST(CAST(('0x' || substr(md5(coalesce(nullif(description, ''), CAST(job_id AS VARCHAR))),
                                 1, 8)) AS UBIGINT) % 5 AS INTEGER) AS fold,
       CAST(CASE WHEN fraudulent = 0 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM p
