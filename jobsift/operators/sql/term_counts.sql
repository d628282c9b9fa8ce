-- Occurrences of each term in each text field of each distinct posting.
-- Lower-casing follows Unicode full default case mapping: dotted capital I
-- becomes i and a combining dot, and a word-final capital sigma becomes final sigma.
WITH p AS (SELECT DISTINCT ON (job_id) * FROM postings),
f AS (
  SELECT * FROM (SELECT job_id, description, company_profile, requirements, benefits FROM p)
  UNPIVOT (text FOR field IN (description, company_profile, requirements, benefits))),
t AS (SELECT job_id, field, unnest(regexp_extract_all(lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)),
                 '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g')), '[\p{L}\p{N}_]{2,}')) AS term
      FROM f)
SELECT job_id, field, term, CAST(count(*) AS BIGINT) AS tf
FROM t GROUP BY job_id, field, term
