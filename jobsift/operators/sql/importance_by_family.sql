-- Mean split importance summed per feature family, with its share.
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
  SELECT f.position, CAST(count(n.position) AS DOUBLE) / 5 AS importance
  FROM feature_names f LEFT JOIN inner_nodes n USING (position)
  GROUP BY f.position),
fam AS (
  SELECT CASE WHEN position < 8 THEN 'category' WHEN position < 13 THEN 'word_count'
              WHEN position < 15 THEN 'salary' WHEN position < 18 THEN 'flag'
              WHEN position < 66 THEN 'description_tfidf'
              WHEN position < 90 THEN 'company_profile_tfidf'
              WHEN position < 110 THEN 'requirements_tfidf' ELSE 'benefits_tfidf' END AS family,
         importance
  FROM imp),
per AS (SELECT family, CAST(count(*) AS INTEGER) AS features, sum(importance) AS importance
        FROM fam GROUP BY family)
SELECT family, features, importance,
       CASE WHEN sum(importance) OVER () > 0 THEN importance / sum(importance) OVER () ELSE 0.0
       END AS share
FROM per
