-- The ROC points of three simple scores, with the trapezoid area under them.
WITH counts AS (
    SELECT score_name, threshold, sum(risk_class) AS bad, sum(1 - risk_class) AS good
    FROM (SELECT *, duration * credit_amount AS credit_density FROM credit_applications)
         UNPIVOT (threshold FOR score_name IN (duration, credit_amount, credit_density))
    WHERE risk_class IN (0, 1) AND isfinite(threshold)
    GROUP BY ALL
),
points AS (
    SELECT score_name, row_number() OVER falling AS point_no, threshold,
           sum(good) OVER falling / sum(good) OVER whole AS fpr,
           sum(bad) OVER falling / sum(bad) OVER whole AS tpr
    FROM counts
    WINDOW whole AS (PARTITION BY score_name),
           falling AS (PARTITION BY score_name ORDER BY threshold DESC)
    QUALIFY sum(good) OVER whole > 0 AND sum(bad) OVER whole > 0
),
strips AS (
    SELECT *, (fpr - lag(fpr) OVER along) * (tpr + lag(tpr) OVER along) / 2 AS strip
    FROM (SELECT * FROM points UNION ALL SELECT DISTINCT score_name, 0, NULL, 0, 0 FROM points)
    WINDOW along AS (PARTITION BY score_name ORDER BY point_no)
)
SELECT * EXCLUDE strip, sum(strip) OVER (PARTITION BY score_name) AS auc FROM strips
