-- Daily visits and running totals of every arm, computed in one batch.
SELECT DISTINCT ON (trial_id, arm, visit_day) trial_id, arm, visit_day,
       count(*) OVER (PARTITION BY trial_id, arm, visit_day) AS n_visits,
       count(converted) OVER so_far AS n_answered,
       count(nullif(converted, false)) OVER so_far AS n_converted,
       count(amount) OVER so_far AS n_spends, avg(amount) OVER so_far AS mean_spend,
       stddev_samp(amount) OVER so_far AS std_spend
FROM (
    SELECT DISTINCT *, CAST(timezone('UTC', visited_at) AS DATE) AS visit_day,
           @finite(spend) AS amount
    FROM trial_visits
    WHERE arm IN ('A', 'B') AND visited_at IS NOT NULL
)
WINDOW so_far AS (PARTITION BY trial_id, arm ORDER BY visit_day)
