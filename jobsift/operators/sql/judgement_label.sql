-- Stand-in verdicts from the review flag with their text labels.
WITH p AS (SELECT DISTINCT ON (job_id) job_id, fraudulent FROM postings),
j AS (SELECT job_id, CAST(CASE WHEN fraudulent = 0 THEN 1 WHEN fraudulent = 1 THEN 0 END
                          AS INTEGER) AS judgement FROM p)
SELECT job_id, judgement,
       CASE WHEN judgement = 1 THEN 'True' WHEN judgement = 0 THEN 'False' END AS judgement_label
FROM j
