-- Payments of known members from 2024-10-16 00:00 up to (not including) 2024-11-16 00:00.
SELECT member_no, COUNT(*) AS payments_30d, SUM(payment_amt) AS amount_30d, MAX(payment_dt) AS last_payment_dt,
       CAST(DATE '2024-11-15' - CAST(MAX(payment_dt) AS DATE) AS INTEGER) AS days_since_last
FROM card_payment
WHERE payment_dt >= TIMESTAMP '2024-10-16 00:00:00' AND payment_dt < TIMESTAMP '2024-11-16 00:00:00'
  AND member_no IN (SELECT member_no FROM card_member)
GROUP BY member_no
