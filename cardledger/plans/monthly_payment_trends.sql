-- Payments per month and the change of the mean from the immediately preceding month.
WITH m AS (
    SELECT strftime(payment_dt, '%Y-%m') AS month, COUNT(*) AS payment_count,
           SUM(payment_amt) AS total_payments, AVG(payment_amt) AS avg_payment_amt
    FROM card_payment WHERE payment_dt IS NOT NULL GROUP BY 1
)
SELECT m.month, m.payment_count, m.total_payments, m.avg_payment_amt,
       m.avg_payment_amt - prev.avg_payment_amt AS avg_change
FROM m LEFT JOIN m AS prev
  ON strftime(strptime(m.month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m') = prev.month
