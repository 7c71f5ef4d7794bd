-- Payment counts and totals per calendar month.
SELECT strftime(payment_dt, '%Y-%m') AS month, COUNT(*) AS payment_count, SUM(payment_amt) AS total_payments
FROM card_payment WHERE payment_dt IS NOT NULL GROUP BY 1
