-- Posting revisions carried by more than one message id.
WITH a AS (SELECT DISTINCT ON (arrival_id) * FROM posting_arrivals)
SELECT job_id, revision, CAST(count(*) AS BIGINT) AS messages,
       min(received_at) AS first_received, max(received_at) AS last_received,
       count(DISTINCT row(action, title, location, department, salary_range, company_profile,
                          description, requirements, benefits, telecommuting, has_company_logo,
                          has_questions, employment_type, required_experience,
                          required_education, industry, "function")) = 1 AS same_content
FROM a GROUP BY job_id, revision HAVING count(*) >= 2
