-- Per feature: least and most splits in a fold, folds using it, population spread.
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
grid AS (SELECT f.feature, f.position, CAST(k.range AS INTEGER) AS fold
         FROM feature_names f CROSS JOIN range(5) AS k),
per AS (
  SELECT g.feature, g.fold, count(n.position) AS splits
  FROM grid g LEFT JOIN inner_nodes n ON n.position = g.position AND n.fold = g.fold
  GROUP BY g.feature, g.fold)
SELECT feature, CAST(min(splits) AS BIGINT) AS min_splits, CAST(max(splits) AS BIGINT) AS max_splits,
       CAST(count(*) FILTER (WHERE splits > 0) AS INTEGER) AS folds_used,
       stddev_pop(splits) AS stddev
FROM per GROUP BY feature
