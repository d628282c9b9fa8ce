-- Codes of every non-empty category value of reviewed postings, in byte order.
WITH p AS (SELECT DISTINCT ON (job_id) * FROM postings WHERE fraudulent IS NOT NULL),
c AS (SELECT location, industry, title, department, "function", required_experience,
             required_education, employment_type FROM p),
l AS (SELECT * FROM c UNPIVOT (value FOR column_name IN
        (location, industry, title, department, "function", required_experience,
         required_education, employment_type))),
v AS (SELECT column_name, value, count(*) AS postings FROM l WHERE value <> ''
      GROUP BY column_name, value)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) AS INTEGER) AS code,
       CAST(postings AS BIGINT) AS postings
FROM v
