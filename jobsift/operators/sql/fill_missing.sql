-- Every delivered row with missing text as '' and invalid flags as -1.
SELECT job_id, coalesce(title, '') AS title, coalesce(location, '') AS location,
       coalesce(department, '') AS department, coalesce(salary_range, '') AS salary_range,
       coalesce(company_profile, '') AS company_profile,
       coalesce(description, '') AS description, coalesce(requirements, '') AS requirements,
       coalesce(benefits, '') AS benefits,
       CAST(CASE WHEN telecommuting IN (0, 1) THEN telecommuting ELSE -1 END AS INTEGER)
         AS telecommuting,
       CAST(CASE WHEN has_company_logo IN (0, 1) THEN has_company_logo ELSE -1 END AS INTEGER)
         AS has_company_logo,
       CAST(CASE WHEN has_questions IN (0, 1) THEN has_questions ELSE -1 END AS INTEGER)
         AS has_questions,
       coalesce(employment_type, '') AS employment_type,
       coalesce(required_experience, '') AS required_experience,
       coalesce(required_education, '') AS required_education,
       coalesce(industry, '') AS industry, coalesce("function", '') AS "function", fraudulent
FROM postings
