-- Unweighted mean probability per cohort pair, pooled over campaigns.
SELECT cohort_from, cohort_to, AVG(CAST(probability_before AS DOUBLE)) AS probability
FROM transition_matrix
GROUP BY cohort_from, cohort_to
