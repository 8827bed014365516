-- Business units by total revenue, with their shares of the grand total.
WITH totals AS (
    SELECT unit_id, sum(revenue) AS total_revenue FROM unit_ledger WHERE isfinite(revenue) GROUP BY 1
)
SELECT *, row_number() OVER downwards AS place,
       total_revenue / nullif(sum(total_revenue) OVER (), 0) AS revenue_share,
       sum(total_revenue) OVER downwards / nullif(sum(total_revenue) OVER (), 0) AS cumulative_share
FROM totals
WINDOW downwards AS (ORDER BY round(total_revenue, 2) DESC, unit_id)
