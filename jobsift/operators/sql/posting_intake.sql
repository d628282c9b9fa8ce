-- Valid export records as typed postings.
WITH r AS (SELECT * FROM posting_records WHERE record <> 'job_id,title,location,department,salary_range,company_profile,description,requirements,benefits,telecommuting,has_company_logo,has_questions,employment_type,required_experience,required_education,industry,function,fraudulent'),
s AS (
  SELECT file_name, line_no, record,
         CASE WHEN regexp_full_match(record,
                '(?s)("(?:[^"]|"")*"|(?:[^,"][^,]*)?)(,("(?:[^"]|"")*"|(?:[^,"][^,]*)?))*')
              THEN regexp_extract_all(record, '(?s)(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) END AS f
  FROM r),
v AS (
  SELECT file_name, line_no, record, f,
         [nullif(CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
          FOR x IN f] AS x
  FROM s),
c AS (
  SELECT *, CASE
    WHEN record = '' THEN 'blank'
    WHEN f IS NULL THEN 'quoting'
    WHEN len(f) <> 18 THEN 'field_count'
    WHEN NOT coalesce(regexp_full_match(x[1], '[0-9]{1,18}'), false) THEN 'job_id'
    WHEN NOT (coalesce(regexp_full_match(x[10], '-?[0-9]{1,9}'), true)
              AND coalesce(regexp_full_match(x[11], '-?[0-9]{1,9}'), true)
              AND coalesce(regexp_full_match(x[12], '-?[0-9]{1,9}'), true)) THEN 'flag'
    WHEN NOT (x[18] IS NULL OR x[18] IN ('0', '1')) THEN 'label'
  END AS reason
  FROM v)
SELECT file_name, line_no, CAST(x[1] AS BIGINT) AS job_id, x[2] AS title, x[3] AS location,
       x[4] AS department, x[5] AS salary_range, x[6] AS company_profile, x[7] AS description,
       x[8] AS requirements, x[9] AS benefits, CAST(x[10] AS INTEGER) AS telecommuting,
       CAST(x[11] AS INTEGER) AS has_company_logo, CAST(x[12] AS INTEGER) AS has_questions,
       x[13] AS employment_type, x[14] AS required_experience, x[15] AS required_education,
       x[16] AS industry, x[17] AS "function", CAST(x[18] AS INTEGER) AS fraudulent
FROM c WHERE reason IS NULL
