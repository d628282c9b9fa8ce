-- Fake share per stored flag value among reviewed postings.
WITH p AS (SELECT DISTINCT ON (job_id) * FROM postings WHERE fraudulent IN (0, 1)),
c AS (SELECT job_id, fraudulent, telecommuting, has_company_logo,
                                has_questions FROM p),
l AS (
  SELECT * FROM c UNPIVOT INCLUDE NULLS (value FOR flag IN (telecommuting, has_company_logo, has_questions)))
SELECT flag, CAST(value AS INTEGER) AS value, CAST(count(*) AS BIGINT) AS labelled,
       CAST(count(*) FILTER (WHERE fraudulent = 1) AS BIGINT) AS fake,
       count(*) FILTER (WHERE fraudulent = 1) / count(*) AS fake_rate
FROM l GROUP BY flag, value
