-- Balances of every member on every day, summed up by month until December 2024.
WITH moves AS (
    SELECT member_no, CAST(charge_dt AS DATE) AS day, COALESCE(charge_amt, 0) AS amt FROM card_charge
    UNION ALL
    SELECT member_no, CAST(payment_dt AS DATE), -COALESCE(payment_amt, 0) FROM card_payment
), daily AS (
    SELECT member_no, day, SUM(amt) AS amt FROM moves
    WHERE day <= DATE '2024-12-31' AND member_no IN (SELECT member_no FROM card_member)
    GROUP BY member_no, day
), days AS (
    SELECT member_no, CAST(UNNEST(generate_series(date_trunc('month', MIN(day)), TIMESTAMP '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS day
    FROM daily GROUP BY member_no
), balances AS (
    SELECT d.member_no, d.day, SUM(COALESCE(amt, 0)) OVER (PARTITION BY d.member_no ORDER BY d.day) AS balance
    FROM days d LEFT JOIN daily m ON m.member_no = d.member_no AND m.day = d.day
)
SELECT member_no, strftime(day, '%Y-%m') AS month, CAST(SUM(balance) AS DOUBLE) / COUNT(*) AS avg_daily_balance,
       MAX(balance) AS highest_balance, ARG_MAX(balance, day) AS closing_balance
FROM balances GROUP BY ALL
