-- Payments by month of the year, all years together.
SELECT CAST(month(payment_dt) AS INTEGER) AS month_of_year, COUNT(*) AS payment_count,
       SUM(payment_amt) AS total_payments, AVG(payment_amt) AS avg_payment_amt
FROM card_payment WHERE payment_dt IS NOT NULL GROUP BY 1
