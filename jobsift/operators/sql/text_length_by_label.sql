-- Word counts of the five text fields for genuine (1) and fake (0) reviewed postings.
WITH p AS (SELECT DISTINCT ON (job_id) * FROM postings WHERE fraudulent IN (0, 1)),
w AS (
  SELECT CASE WHEN fraudulent = 1 THEN 0 ELSE 1 END AS label,
    len(regexp_extract_all(coalesce(title, ''), '[^ \t\n\r\f\x0B\x{A0}\x{3000}]+')) AS title,
    len(regexp_extract_all(coalesce(description, ''), '[^ \t\n\r\f\x0B\x{A0}\x{3000}]+'))
      AS description,
    len(regexp_extract_all(coalesce(requirements, ''), '[^ \t\n\r\f\x0B\x{A0}\x{3000}]+'))
      AS requirements,
    len(regexp_extract_all(coalesce(company_profile, ''), '[^ \t\n\r\f\x0B\x{A0}\x{3000}]+'))
      AS company_profile,
    len(regexp_extract_all(coalesce(benefits, ''), '[^ \t\n\r\f\x0B\x{A0}\x{3000}]+'))
      AS benefits
  FROM p),
l AS (SELECT * FROM w UNPIVOT INCLUDE NULLS (words FOR field IN
        (title, description, requirements, company_profile, benefits)))
SELECT field, CAST(label AS INTEGER) AS label, CAST(count(*) AS BIGINT) AS postings,
       avg(words) AS mean_words, CAST(min(words) AS BIGINT) AS min_words,
       CAST(max(words) AS BIGINT) AS max_words
FROM l GROUP BY field, label
