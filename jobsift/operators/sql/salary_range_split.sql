-- Numeric bounds of plain salary ranges per distinct posting.
WITH p AS (SELECT DISTINCT ON (job_id) job_id, salary_range FROM postings),
m AS (
  SELECT job_id, salary_range,
         regexp_full_match(salary_range, ' *([0-9]{1,18}) *(- *([0-9]{1,18}) *)?') AS ok
  FROM p)
SELECT job_id, salary_range,
       CASE WHEN ok THEN CAST(regexp_extract(salary_range, '^ *([0-9]{1,18})', 1) AS BIGINT)
       END AS salary_range_start,
       CASE WHEN ok THEN CAST(nullif(regexp_extract(salary_range, '- *([0-9]{1,18}) *$', 1), '')
                              AS BIGINT) END AS salary_range_end
FROM m
