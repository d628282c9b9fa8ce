-- Words of the five text fields per distinct posting.
WITH p AS (SELECT DISTINCT ON (job_id) * FROM postings)
SELECT job_id,
  CAST(len(regexp_extract_all(coalesce(title, ''), '[^ \t\n\r\f\x0B\x{A0}\x{3000}]+')) AS BIGINT)
    AS title_wordsLen,
  CAST(len(regexp_extract_all(coalesce(description, ''), '[^ \t\n\r\f\x0B\x{A0}\x{3000}]+'))
    AS BIGINT) AS description_wordsLen,
  CAST(len(regexp_extract_all(coalesce(requirements, ''), '[^ \t\n\r\f\x0B\x{A0}\x{3000}]+'))
    AS BIGINT) AS requirements_wordsLen,
  CAST(len(regexp_extract_all(coalesce(company_profile, ''), '[^ \t\n\r\f\x0B\x{A0}\x{3000}]+'))
    AS BIGINT) AS company_profile_wordsLen,
  CAST(len(regexp_extract_all(coalesce(benefits, ''), '[^ \t\n\r\f\x0B\x{A0}\x{3000}]+'))
    AS BIGINT) AS benefits_wordsLen
FROM p
