-- Standing scores, payment ratios and compound flags of every application.
WITH scored AS (
    SELECT application_id, @finite(duration) AS months, @finite(credit_amount) AS amount,
           @finite(installment_commitment) AS commitment, @finite(age) AS years,
           CASE checking_status WHEN 'no checking' THEN -2 WHEN '<0' THEN -1
                WHEN '0<=X<200' THEN 1 WHEN '>=200' THEN 2 END AS checking,
           CASE savings_status WHEN 'no known savings' THEN -2 WHEN '<100' THEN 1
                WHEN '100<=X<500' THEN 2 WHEN '500<=X<1000' THEN 3 WHEN '>=1000' THEN 4
           END AS savings,
           CASE employment WHEN 'unemployed' THEN -1 WHEN '<1' THEN 1 WHEN '1<=X<4' THEN 2
                WHEN '4<=X<7' THEN 3 WHEN '>=7' THEN 4 END AS tenure,
           checking + savings + tenure AS financial_health
    FROM credit_applications
)
SELECT application_id, financial_health, amount / nullif(months + 1e-10, 0) AS monthly_payment,
       commitment / nullif(amount + 1e-6, 0) AS debt_pressure,
       amount / nullif(financial_health + max(financial_health) OVER (), 0) AS payment_burden,
       amount / checking AS credit_risk_score, years * tenure AS career_stability,
       if(amount > median(amount) OVER () AND financial_health <= 2, 1, 0) AS high_risk_flag,
       if(savings <= 1 AND months > 24, 1, 0) AS low_savings_flag,
       if(tenure <= 1 AND commitment >= 3, 1, 0) AS unstable_employment_flag
FROM scored
