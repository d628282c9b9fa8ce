-- Category codes of every distinct posting from dictionaries of reviewed postings.
WITH p AS (SELECT DISTINCT ON (job_id) * FROM postings),
c AS (SELECT location, industry, title, department, "function", required_experience,
             required_education, employment_type FROM p WHERE fraudulent IS NOT NULL),
l AS (SELECT * FROM c UNPIVOT (value FOR column_name IN
        (location, industry, title, department, "function", required_experience,
         required_education, employment_type))),
d AS (SELECT column_name, value,
             row_number() OVER (PARTITION BY column_name ORDER BY value) AS code
      FROM (SELECT DISTINCT column_name, value FROM l WHERE value <> '')),
a AS (SELECT * FROM (SELECT job_id, location, industry, title, department, "function",
                            required_experience, required_education, employment_type FROM p)
      UNPIVOT INCLUDE NULLS (value FOR column_name IN
        (location, industry, title, department, "function", required_experience,
         required_education, employment_type))),
coded AS (
  SELECT a.job_id, a.column_name,
         CAST(CASE WHEN a.value IS NULL OR a.value = '' THEN 0 ELSE coalesce(d.code, -1) END
              AS INTEGER) AS code
  FROM a LEFT JOIN d ON d.column_name = a.column_name AND d.value = a.value)
SELECT * FROM coded PIVOT (first(code) FOR column_name IN
  ('location' AS location, 'industry' AS industry, 'title' AS title, 'department' AS department,
   'function' AS "function", 'required_experience' AS required_experience,
   'required_education' AS required_education, 'employment_type' AS employment_type))
