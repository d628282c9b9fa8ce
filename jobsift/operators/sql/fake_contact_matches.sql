-- Contacts of open, unreviewed postings that a known fake gives too.
WITH p AS (SELECT DISTINCT ON (job_id) * FROM postings),
a AS (SELECT DISTINCT ON (arrival_id) * FROM posting_arrivals),
v AS (
  SELECT 0 AS source, 0 AS revision, NULL::TIMESTAMPTZ AS received_at, NULL::BIGINT AS arrival_id,
         'upsert' AS action, * EXCLUDE (fraudulent)
  FROM p
  UNION ALL BY NAME
  SELECT 1 AS source, * EXCLUDE (event_time) FROM a),
m AS (SELECT * FROM v
      QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY revision DESC, source DESC,
                                 received_at DESC NULLS LAST, arrival_id DESC NULLS LAST) = 1),
t AS (
  SELECT job_id, fraudulent, true AS known,
         [title, company_profile, description, requirements, benefits] AS texts
  FROM p WHERE fraudulent IN (0, 1)
  UNION ALL
  SELECT m.job_id, NULL, false,
         [m.title, m.company_profile, m.description, m.requirements, m.benefits]
  FROM m LEFT JOIN p USING (job_id)
  WHERE m.action <> 'withdraw' AND p.fraudulent IS NULL),
f AS (SELECT job_id, fraudulent, known, unnest(texts) AS body FROM t),
c AS (SELECT DISTINCT job_id, fraudulent, known,
             unnest(regexp_extract_all(body, '#(?:URL|EMAIL|PHONE)_[A-Za-z0-9]+#')) AS contact
      FROM f),
k AS (SELECT contact, count(*) FILTER (fraudulent = 1) AS known_fakes,
             count(*) FILTER (fraudulent = 0) AS known_genuine
      FROM c WHERE known GROUP BY contact)
SELECT c.job_id, contact, known_fakes, known_genuine
FROM c JOIN k USING (contact) WHERE NOT c.known AND known_fakes > 0
