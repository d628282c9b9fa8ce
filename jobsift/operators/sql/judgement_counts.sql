-- Stand-in verdicts from the review flag, counted as True then False.
WITH p AS (SELECT DISTINCT ON (job_id) job_id, fraudulent FROM postings),
j AS (SELECT CASE WHEN fraudulent = 0 THEN 1 WHEN fraudulent = 1 THEN 0 END AS judgement FROM p)
SELECT t.judgement_label, CAST(count(j.judgement) AS BIGINT) AS amount
FROM (VALUES ('True', 1), ('False', 0)) AS t(judgement_label, judgement)
LEFT JOIN j ON j.judgement = t.judgement
GROUP BY t.judgement_label
