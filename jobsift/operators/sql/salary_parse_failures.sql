-- Salary texts that are not a plain numeric range, with their postings.
WITH p AS (SELECT DISTINCT ON (job_id) job_id, salary_range FROM postings)
SELECT salary_range, CAST(count(*) AS BIGINT) AS postings
FROM p
WHERE salary_range IS NOT NULL
  AND NOT regexp_full_match(salary_range, ' *([0-9]{1,18}) *(- *([0-9]{1,18}) *)?')
GROUP BY salary_range
