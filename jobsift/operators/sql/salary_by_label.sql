-- Stated salaries of genuine (1) and fake (0) reviewed postings.
WITH p AS (SELECT DISTINCT ON (job_id) * FROM postings WHERE fraudulent IN (0, 1)),
m AS (
  SELECT CASE WHEN fraudulent = 1 THEN 0 ELSE 1 END AS label, salary_range,
         regexp_full_match(salary_range, ' *([0-9]{1,18}) *(- *([0-9]{1,18}) *)?') AS ok
  FROM p),
b AS (
  SELECT label,
         CASE WHEN ok THEN CAST(regexp_extract(salary_range, '^ *([0-9]{1,18})', 1) AS BIGINT)
         END AS s,
         CASE WHEN ok THEN CAST(nullif(regexp_extract(salary_range, '- *([0-9]{1,18}) *$', 1),
                                       '') AS BIGINT) END AS e
  FROM m)
SELECT label, CAST(count(*) AS BIGINT) AS postings, CAST(count(s) AS BIGINT) AS with_salary,
       avg(s) AS mean_start, avg(e) AS mean_end, min(s) AS min_start, max(e) AS max_end
FROM b GROUP BY label
