-- Postings merged with the feed: latest revision wins, withdrawals delete.
WITH p AS (SELECT DISTINCT ON (job_id) * FROM postings),
a AS (SELECT DISTINCT ON (arrival_id) * FROM posting_arrivals),
v AS (
  SELECT job_id, 0 AS revision, 0 AS source, NULL::TIMESTAMPTZ AS received_at,
         NULL::BIGINT AS arrival_id, 'upsert' AS action, NULL::TIMESTAMPTZ AS event_time,
         title, location, department, salary_range, company_profile, description, requirements,
         benefits, telecommuting, has_company_logo, has_questions, employment_type,
         required_experience, required_education, industry, "function"
  FROM p
  UNION ALL
  SELECT job_id, revision, 1, received_at, arrival_id, action, event_time, title, location,
         department, salary_range, company_profile, description, requirements, benefits,
         telecommuting, has_company_logo, has_questions, employment_type, required_experience,
         required_education, industry, "function"
  FROM a),
w AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY revision DESC, source DESC,
                                   received_at DESC NULLS LAST, arrival_id DESC NULLS LAST) AS rn
      FROM v)
SELECT w.job_id, w.title, w.location, w.department, w.salary_range, w.company_profile,
       w.description, w.requirements, w.benefits, w.telecommuting, w.has_company_logo,
       w.has_questions, w.employment_type, w.required_experience, w.required_education,
       w.industry, w."function", p.fraudulent, CAST(w.revision AS INTEGER) AS revision,
       w.event_time AS updated_at
FROM w LEFT JOIN p USING (job_id)
WHERE w.rn = 1 AND w.action <> 'withdraw'
