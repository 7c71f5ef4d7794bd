-- Charges, payments, net and cumulative net per calendar month.
WITH c AS (SELECT strftime(charge_dt, '%Y-%m') AS month, COUNT(*) AS n, SUM(charge_amt) AS s
           FROM card_charge WHERE charge_dt IS NOT NULL GROUP BY 1),
     p AS (SELECT strftime(payment_dt, '%Y-%m') AS month, COUNT(*) AS n, SUM(payment_amt) AS s
           FROM card_payment WHERE payment_dt IS NOT NULL GROUP BY 1),
     m AS (
    SELECT COALESCE(c.month, p.month) AS month,
           COALESCE(c.n, 0) AS charge_count, COALESCE(c.s, 0) AS total_charges,
           COALESCE(p.n, 0) AS payment_count, COALESCE(p.s, 0) AS total_payments
    FROM c FULL OUTER JOIN p ON c.month = p.month
)
SELECT month, charge_count, total_charges, payment_count, total_payments,
       total_charges - total_payments AS net,
       SUM(total_charges - total_payments) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS cumulative_net
FROM m
