-- Missing, empty, blank and invalid values per posting column (17 rows).
WITH p AS (SELECT DISTINCT ON (job_id) * FROM postings),
t AS (
  SELECT * FROM (SELECT title, location, department, salary_range, company_profile, description,
                        requirements, benefits, employment_type, required_experience,
                        required_education, industry, "function" FROM p)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN
    (title, location, department, salary_range, company_profile, description, requirements,
     benefits, employment_type, required_experience, required_education, industry,
     "function"))),
i AS (
  SELECT * FROM (SELECT telecommuting, has_company_logo, has_questions, fraudulent FROM p)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN
    (telecommuting, has_company_logo, has_questions, fraudulent))),
n AS (SELECT count(*) AS rows FROM p)
SELECT column_name, CAST((SELECT rows FROM n) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE value = '') AS BIGINT) AS empties,
       CAST(count(*) FILTER (WHERE regexp_full_match(value,
         '[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))
         AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE column_name = 'salary_range' AND value IS NOT NULL AND NOT
         regexp_full_match(value, ' *([0-9]{1,18}) *(- *([0-9]{1,18}) *)?')) AS BIGINT) AS invalid
FROM t GROUP BY column_name
UNION ALL
SELECT column_name, CAST((SELECT rows FROM n) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS empties, CAST(0 AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE value IS NOT NULL AND value NOT IN (0, 1)) AS BIGINT)
         AS invalid
FROM i GROUP BY column_name
