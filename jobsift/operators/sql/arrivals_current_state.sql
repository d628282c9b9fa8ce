-- Each feed posting's latest message and whether it withdraws the posting.
WITH a AS (SELECT DISTINCT ON (arrival_id) * FROM posting_arrivals),
r AS (SELECT *, row_number() OVER (PARTITION BY job_id
                                   ORDER BY revision DESC, received_at DESC, arrival_id DESC) AS rn
      FROM a)
SELECT job_id, revision, arrival_id, action = 'withdraw' AS withdrawn, event_time, title,
       location, department, salary_range, company_profile, description, requirements, benefits,
       telecommuting, has_company_logo, has_questions, employment_type, required_experience,
       required_education, industry, "function"
FROM r WHERE rn = 1
