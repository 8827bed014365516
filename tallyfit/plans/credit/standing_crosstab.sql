-- Applications by savings status and checking status.
SELECT savings_status, count(*) FILTER (checking_status = 'no checking') AS no_account,
       count(*) FILTER (checking_status = '<0') AS overdrawn,
       count(*) FILTER (checking_status = '0<=X<200') AS under_200,
       count(*) FILTER (checking_status = '>=200') AS from_200,
       count(checking_status) - no_account - overdrawn - under_200 - from_200 AS other,
       count(*) - count(checking_status) AS missing
FROM credit_applications
GROUP BY savings_status
