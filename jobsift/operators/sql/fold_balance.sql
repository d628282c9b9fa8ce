-- Labelled postings, classes and distinct descriptions per fold, all five folds.
WITH p AS (SELECT DISTINCT ON (job_id) job_id, description, fraudulent FROM postings
           WHERE fraudulent IN (0, 1)),
f AS (
  SELECT CAST(CAST(('0x' || substr(md5(coalesce(nullif(description, ''),
                                                CAST(job_id AS VARCHAR))), 1, 8)) AS UBIGINT)
              % 5 AS INTEGER) AS fold, description, fraudulent
  FROM p)
SELECT k.fold, CAST(count(f.fold) AS BIGINT) AS postings,
       CAST(count(*) FILTER (WHERE f.fraudulent = 0) AS BIGINT) AS genuine,
       CAST(count(*) FILTER (WHERE f.fraudulent = 1) AS BIGINT) AS fake,
       CAST(count(DISTINCT nullif(f.description, '')) AS BIGINT) AS descriptions
FROM (SELECT CAST(range AS INTEGER) AS fold FROM range(5)) AS k
LEFT JOIN f ON f.fold = k.fold
GROUP BY k.fold
