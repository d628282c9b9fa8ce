-- Splits and threshold range of every feature the fold models cut.
WITH feature_names AS (
  SELECT CAST(i - 1 AS INTEGER) AS position, name AS feature
  FROM (SELECT unnest(list_concat(
          ['location', 'industry', 'title', 'department', 'function', 'required_experience',
           'required_education', 'employment_type', 'description_wordsLen',
           'requirements_wordsLen', 'company_profile_wordsLen', 'benefits_wordsLen',
           'title_wordsLen', 'salary_range_start', 'salary_range_end', 'has_company_logo',
           'has_questions', 'telecommuting'],
          [format('description_tfidf{}', x) FOR x IN range(48)],
          [format('company_profile_tfidf{}', x) FOR x IN range(24)],
          [format('requirements_tfidf{}', x) FOR x IN range(20)],
          [format('benefits_tfidf{}', x) FOR x IN range(12)])) AS name,
               unnest(range(1, 123)) AS i)),
inner_nodes AS (
  SELECT fold, treeID, nodeData.split.featureIndex AS position,
         nodeData.split.leftCategoriesOrThreshold[1] AS threshold
  FROM model_nodes
  WHERE nodeData.leftChild >= 0 AND nodeData.split.featureIndex BETWEEN 0 AND 121)
SELECT f.feature, CAST(count(*) AS BIGINT) AS splits, min(n.threshold) AS min_threshold,
       max(n.threshold) AS max_threshold,
       CAST(count(DISTINCT n.threshold) AS BIGINT) AS distinct_thresholds
FROM inner_nodes n JOIN feature_names f USING (position)
WHERE n.threshold IS NOT NULL
GROUP BY f.feature
