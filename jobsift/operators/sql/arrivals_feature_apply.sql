-- Category codes of the feed's open postings from dictionaries of reviewed postings.
WITH p AS (SELECT DISTINCT ON (job_id) * FROM postings WHERE fraudulent IS NOT NULL),
l AS (SELECT * FROM (SELECT location, industry, title, department, "function",
                            required_experience, required_education, employment_type FROM p)
      UNPIVOT (value FOR column_name IN
        (location, industry, title, department, "function", required_experience,
         required_education, employment_type))),
d AS (SELECT column_name, value,
             row_number() OVER (PARTITION BY column_name ORDER BY value) AS code
      FROM (SELECT DISTINCT column_name, value FROM l WHERE value <> '')),
a AS (SELECT DISTINCT ON (arrival_id) * FROM posting_arrivals),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY revision DESC,
                                   received_at DESC, arrival_id DESC) AS rn FROM a)
        WHERE rn = 1 AND action <> 'withdraw'),
u AS (SELECT * FROM (SELECT job_id, location, industry, title, department, "function",
                            required_experience, required_education, employment_type FROM cur)
      UNPIVOT INCLUDE NULLS (value FOR column_name IN
        (location, industry, title, department, "function", required_experience,
         required_education, employment_type))),
coded AS (
  SELECT u.job_id, u.column_name,
         CAST(CASE WHEN u.value IS NULL OR u.value = '' THEN 0 ELSE coalesce(d.code, -1) END
              AS INTEGER) AS code
  FROM u LEFT JOIN d ON d.column_name = u.column_name AND d.value = u.value)
SELECT * FROM coded PIVOT (first(code) FOR column_name IN
  ('location' AS location, 'industry' AS industry, 'title' AS title, 'department' AS department,
   'function' AS "function", 'required_experience' AS required_experience,
   'required_education' AS required_education, 'employment_type' AS employment_type))
