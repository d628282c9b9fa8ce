-- Top terms per text field of reviewed postings, with slot, df and IDF.
-- Lower-casing follows Unicode full default case mapping: dotted capital I
-- becomes i and a combining dot, and a word-final capital sigma becomes final sigma.
WITH p AS (SELECT DISTINCT ON (job_id) * FROM postings WHERE fraudulent IS NOT NULL),
n AS (SELECT count(*) AS n FROM p),
f AS (
  SELECT * FROM (SELECT job_id, description, company_profile, requirements, benefits FROM p)
  UNPIVOT (text FOR field IN (description, company_profile, requirements, benefits))),
t AS (SELECT job_id, field, unnest(regexp_extract_all(lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)),
                 '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g')), '[\p{L}\p{N}_]{2,}')) AS term
      FROM f),
s AS (SELECT field, term, count(*) AS total, count(DISTINCT job_id) AS df FROM t
      GROUP BY field, term),
w AS (SELECT *, CASE field WHEN 'description' THEN 48 WHEN 'company_profile' THEN 24
                           WHEN 'requirements' THEN 20 ELSE 12 END AS k,
             row_number() OVER (PARTITION BY field ORDER BY total DESC, term) AS r
      FROM s)
SELECT field, CAST(row_number() OVER (PARTITION BY field ORDER BY term) - 1 AS INTEGER) AS slot,
       term, CAST(total AS BIGINT) AS total, CAST(df AS BIGINT) AS df,
       ln((1 + (SELECT n FROM n)) / (1 + df)) + 1 AS idf
FROM w WHERE r <= k
