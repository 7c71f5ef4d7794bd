-- Each statement against the payments carrying its number.
WITH p AS (
    SELECT statement_no, COUNT(*) AS n, SUM(payment_amt) AS amt, MAX(payment_dt) AS last_dt
    FROM card_payment WHERE statement_no IS NOT NULL GROUP BY statement_no
), reached AS (
    SELECT s.statement_no, MIN(q.payment_dt) AS dt
    FROM card_statement s JOIN card_payment q ON q.statement_no = s.statement_no
    WHERE (SELECT SUM(e.payment_amt) FROM card_payment e WHERE e.statement_no = q.statement_no
           AND (e.payment_dt < q.payment_dt OR e.payment_dt = q.payment_dt AND e.payment_no <= q.payment_no)) >= s.statement_amt
    GROUP BY s.statement_no
)
SELECT s.statement_no, s.member_no, s.statement_dt, s.due_dt, s.statement_amt,
       COALESCE(p.n, 0) AS payment_count,
       COALESCE(p.amt, 0) AS paid_amt,
       p.last_dt AS last_payment_dt,
       CASE WHEN COALESCE(p.amt, 0) <= 0 THEN 'unpaid'
            WHEN COALESCE(p.amt, 0) < s.statement_amt THEN 'partial'
            WHEN COALESCE(p.amt, 0) = s.statement_amt THEN 'paid'
            WHEN COALESCE(p.amt, 0) > s.statement_amt THEN 'overpaid' END AS status,
       r.dt > s.due_dt AS paid_late
FROM card_statement s LEFT JOIN p ON s.statement_no = p.statement_no
LEFT JOIN reached r ON s.statement_no = r.statement_no
