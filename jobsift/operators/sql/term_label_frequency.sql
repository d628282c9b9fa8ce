-- Genuine and fake reviewed postings containing each term, per text field.
-- Lower-casing follows Unicode full default case mapping: dotted capital I
-- becomes i and a combining dot, and a word-final capital sigma becomes final sigma.
WITH p AS (SELECT DISTINCT ON (job_id) * FROM postings WHERE fraudulent IN (0, 1)),
f AS (
  SELECT * FROM (SELECT job_id, fraudulent, description, company_profile, requirements, benefits
                 FROM p)
  UNPIVOT (text FOR field IN (description, company_profile, requirements, benefits))),
t AS (SELECT DISTINCT job_id, fraudulent, field,
             unnest(regexp_extract_all(lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)),
                 '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g')), '[\p{L}\p{N}_]{2,}')) AS term
      FROM f)
SELECT field, term, CAST(count(*) FILTER (WHERE fraudulent = 0) AS BIGINT) AS df_genuine,
       CAST(count(*) FILTER (WHERE fraudulent = 1) AS BIGINT) AS df_fake,
       count(*) FILTER (WHERE fraudulent = 1) / count(*) AS fake_share
FROM t GROUP BY field, term
