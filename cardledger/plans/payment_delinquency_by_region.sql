-- Statements not paid in full by their due date, per member region and statement month.
WITH on_time AS (
    SELECT p.statement_no, SUM(p.payment_amt) AS amt
    FROM card_payment p JOIN card_statement s ON p.statement_no = s.statement_no
    WHERE p.payment_dt <= s.due_dt
    GROUP BY p.statement_no
),
flagged AS (
    SELECT s.member_no, strftime(s.statement_dt, '%Y-%m') AS month,
           CASE WHEN COALESCE(o.amt, 0) > 0 AND COALESCE(o.amt, 0) >= s.statement_amt THEN 0 ELSE 1 END AS late
    FROM card_statement s LEFT JOIN on_time o ON s.statement_no = o.statement_no
    WHERE s.statement_dt IS NOT NULL
)
SELECT m.region_no, f.month, COUNT(*) AS statement_count, SUM(f.late) AS not_paid_on_time,
       CAST(SUM(f.late) AS DOUBLE) / COUNT(*) AS delinquency_rate
FROM flagged f LEFT JOIN card_member m ON f.member_no = m.member_no
GROUP BY m.region_no, f.month
