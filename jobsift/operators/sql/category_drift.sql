-- Category value shares of reviewed postings against the feed's open postings.
WITH p AS (SELECT DISTINCT ON (job_id) * FROM postings WHERE fraudulent IS NOT NULL),
a AS (SELECT DISTINCT ON (arrival_id) * FROM posting_arrivals),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY revision DESC,
                                   received_at DESC, arrival_id DESC) AS rn FROM a)
        WHERE rn = 1 AND action <> 'withdraw'),
rl AS (SELECT * FROM (SELECT location, industry, title, department, "function",
                             required_experience, required_education, employment_type FROM p)
       UNPIVOT INCLUDE NULLS (value FOR column_name IN
         (location, industry, title, department, "function", required_experience,
          required_education, employment_type))),
cl AS (SELECT * FROM (SELECT location, industry, title, department, "function",
                             required_experience, required_education, employment_type FROM cur)
       UNPIVOT INCLUDE NULLS (value FOR column_name IN
         (location, industry, title, department, "function", required_experience,
          required_education, employment_type))),
r AS (SELECT column_name, value, count(*) / (SELECT count(*) FROM p) AS share
      FROM rl GROUP BY column_name, value),
c AS (SELECT column_name, value, count(*) / (SELECT count(*) FROM cur) AS share
      FROM cl GROUP BY column_name, value)
SELECT coalesce(r.column_name, c.column_name) AS column_name,
       CASE WHEN r.column_name IS NOT NULL THEN r.value ELSE c.value END AS value,
       coalesce(r.share, 0.0) AS reference_share, coalesce(c.share, 0.0) AS current_share,
       r.column_name IS NULL AS unseen
FROM r FULL OUTER JOIN c ON r.column_name = c.column_name
                        AND r.value IS NOT DISTINCT FROM c.value
