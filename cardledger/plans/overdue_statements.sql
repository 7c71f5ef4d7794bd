-- Statements due before 2024-11-15 whose payments made by the end of that day fall short.
WITH p AS (
    SELECT statement_no, SUM(payment_amt) AS amt
    FROM card_payment
    WHERE statement_no IS NOT NULL AND payment_dt < TIMESTAMP '2024-11-16 00:00:00'
    GROUP BY statement_no
)
SELECT s.statement_no, s.member_no, s.due_dt, s.statement_amt,
       COALESCE(p.amt, 0) AS paid_amt,
       s.statement_amt - COALESCE(p.amt, 0) AS shortfall,
       CAST(DATE '2024-11-15' - CAST(s.due_dt AS DATE) AS INTEGER) AS days_overdue
FROM card_statement s LEFT JOIN p ON s.statement_no = p.statement_no
WHERE s.due_dt < TIMESTAMP '2024-11-15 00:00:00' AND COALESCE(p.amt, 0) < s.statement_amt
