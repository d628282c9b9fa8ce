-- Fake share of reviewed postings with and without each text field filled in.
WITH p AS (SELECT DISTINCT ON (job_id) * FROM postings WHERE fraudulent IN (0, 1)),
c AS (
  SELECT fraudulent,
    title, location, department, salary_range, company_profile, description, requirements,
    benefits, employment_type, required_experience, required_education, industry, "function"
  FROM p),
l AS (SELECT * FROM c UNPIVOT INCLUDE NULLS (text FOR field IN
        (title, location, department, salary_range, company_profile, description, requirements,
         benefits, employment_type, required_experience, required_education, industry,
         "function"))),
m AS (
  SELECT field, fraudulent,
    coalesce(text IS NULL OR text = '' OR regexp_full_match(text,
      '[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
      false) AS missing
  FROM l)
SELECT field, missing, CAST(count(*) AS BIGINT) AS labelled,
       CAST(count(*) FILTER (WHERE fraudulent = 1) AS BIGINT) AS fake,
       count(*) FILTER (WHERE fraudulent = 1) / count(*) AS fake_rate
FROM m GROUP BY field, missing
