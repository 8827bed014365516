-- The empirical distribution of spend in each trial.
SELECT trial_id, spend, count(*) AS n_at,
       CAST(sum(n_at) OVER (PARTITION BY trial_id ORDER BY spend) AS BIGINT) AS n_up_to,
       n_up_to / sum(n_at) OVER (PARTITION BY trial_id) AS ecdf
FROM (SELECT DISTINCT * FROM trial_visits)
WHERE isfinite(spend)
GROUP BY trial_id, spend
