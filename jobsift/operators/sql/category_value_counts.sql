-- Distinct postings per value of each category column; NULL is a value.
WITH p AS (SELECT DISTINCT ON (job_id) * FROM postings),
c AS (SELECT job_id, fraudulent, location, industry, title, department,
                                "function", required_experience, required_education,
                                employment_type FROM p),
l AS (
  SELECT * FROM c UNPIVOT INCLUDE NULLS (value FOR column_name IN (location, industry, title, department, "function", required_experience,
     required_education, employment_type
 )))
SELECT column_name, value, CAST(count(*) AS BIGINT) AS postings,
       CAST(count(fraudulent) AS BIGINT) AS labelled
FROM l GROUP BY column_name, value
