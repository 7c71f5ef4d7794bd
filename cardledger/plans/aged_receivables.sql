-- Open amounts on 2024-11-15 by days past due; payments settle each member's statements one by one, oldest first.
WITH paid AS (
    SELECT member_no, GREATEST(SUM(payment_amt), 0) AS amt
    FROM card_payment WHERE payment_dt < TIMESTAMP '2024-11-16 00:00:00' GROUP BY member_no
), billed AS (
    SELECT member_no, statement_amt, DATE '2024-11-15' - CAST(due_dt AS DATE) AS days,
           SUM(statement_amt) OVER (PARTITION BY member_no ORDER BY due_dt, statement_no
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS so_far
    FROM card_statement
    WHERE statement_dt < TIMESTAMP '2024-11-16 00:00:00' AND due_dt IS NOT NULL AND statement_amt > 0
      AND member_no IN (SELECT member_no FROM card_member)
), due AS (
    SELECT b.member_no, b.days, GREATEST(LEAST(b.statement_amt, b.so_far - COALESCE(p.amt, 0)), 0) AS amt
    FROM billed b LEFT JOIN paid p ON p.member_no = b.member_no
)
SELECT member_no, SUM(amt) AS open_amt,
       COALESCE(SUM(amt) FILTER (days <= 0), 0) AS not_due,
       COALESCE(SUM(amt) FILTER (days BETWEEN 1 AND 30), 0) AS days_1_30,
       COALESCE(SUM(amt) FILTER (days BETWEEN 31 AND 60), 0) AS days_31_60,
       COALESCE(SUM(amt) FILTER (days BETWEEN 61 AND 90), 0) AS days_61_90,
       COALESCE(SUM(amt) FILTER (days > 90), 0) AS days_over_90
FROM due GROUP BY member_no HAVING SUM(amt) > 0
