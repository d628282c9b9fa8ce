-- Every state of a posting and its period, by comparing each version with all higher ones.
WITH p AS (SELECT DISTINCT ON (job_id) * FROM postings),
a AS (SELECT DISTINCT ON (arrival_id) * FROM posting_arrivals),
v AS (
  SELECT 0 AS source, 0 AS revision, NULL::TIMESTAMPTZ AS received_at, NULL::BIGINT AS arrival_id,
         'upsert' AS action, NULL::TIMESTAMPTZ AS event_time, * EXCLUDE (fraudulent)
  FROM p
  UNION ALL BY NAME
  SELECT 1 AS source, * FROM a),
c AS (SELECT *, coalesce(event_time, '-infinity'::TIMESTAMPTZ) AS start FROM v
      QUALIFY row_number() OVER (PARTITION BY job_id, revision ORDER BY source DESC,
                                 received_at DESC NULLS LAST, arrival_id DESC NULLS LAST) = 1),
e AS (SELECT c.*, (SELECT min(h.start) FROM c h
                   WHERE h.job_id = c.job_id AND h.revision > c.revision) AS valid_to
      FROM c)
SELECT job_id, CAST(revision AS INTEGER) AS revision, event_time AS valid_from, valid_to, title,
       location, department, salary_range, company_profile, description, requirements, benefits,
       telecommuting, has_company_logo, has_questions, employment_type, required_experience,
       required_education, industry, "function"
FROM e WHERE action <> 'withdraw' AND (valid_to IS NULL OR start < valid_to)
