-- All 122 features ranked by mean split count, ties by name.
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
  WHERE nodeData.leftChild >= 0 AND nodeData.split.featureIndex BETWEEN 0 AND 121),
imp AS (
  SELECT f.feature, CAST(count(n.position) AS DOUBLE) / 5 AS importance
  FROM feature_names f LEFT JOIN inner_nodes n USING (position)
  GROUP BY f.feature)
SELECT CAST(row_number() OVER (ORDER BY importance DESC, feature) AS INTEGER) AS rank,
       feature, importance
FROM imp
