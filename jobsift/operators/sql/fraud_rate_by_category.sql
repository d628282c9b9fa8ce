-- Fake share per category value among reviewed postings.
WITH p AS (SELECT DISTINCT ON (job_id) * FROM postings WHERE fraudulent IN (0, 1)),
c AS (SELECT job_id, fraudulent, location, industry, title, department,
                                "function", required_experience, required_education,
                                employment_type FROM p),
l AS (
  SELECT * FROM c UNPIVOT INCLUDE NULLS (value FOR column_name IN (location, industry, title, department, "function", required_experience,
     required_education, employment_type
 )))
SELECT column_name, value, CAST(count(*) AS BIGINT) AS labelled,
       CAST(count(*) FILTER (WHERE fraudulent = 1) AS BIGINT) AS fake,
       count(*) FILTER (WHERE fraudulent = 1) / count(*) AS fake_rate
FROM l GROUP BY column_name, value
