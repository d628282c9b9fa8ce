-- Every delivered row in the fixed schema with the genuine label.
SELECT job_id, title, location, department, salary_range, company_profile, description,
       requirements, benefits, telecommuting, has_company_logo, has_questions, employment_type,
       required_experience, required_education, industry, "function",
       CAST(CASE WHEN fraudulent IS NULL THEN NULL WHEN fraudulent = 0 THEN 1 ELSE 0 END
            AS INTEGER) AS label
FROM postings
