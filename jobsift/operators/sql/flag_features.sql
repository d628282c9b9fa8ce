-- Flags as 0/1 with -1 for anything else, per distinct posting.
WITH p AS (SELECT DISTINCT ON (job_id) * FROM postings)
SELECT job_id,
       CAST(CASE WHEN has_company_logo IN (0, 1) THEN has_company_logo ELSE -1 END AS INTEGER)
         AS has_company_logo,
       CAST(CASE WHEN has_questions IN (0, 1) THEN has_questions ELSE -1 END AS INTEGER)
         AS has_questions,
       CAST(CASE WHEN telecommuting IN (0, 1) THEN telecommuting ELSE -1 END AS INTEGER)
         AS telecommuting
FROM p
