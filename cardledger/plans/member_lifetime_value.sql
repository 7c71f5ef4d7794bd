-- Per member as of 2024-11-15: tenure, lifetime totals, monthly charge rate, statements paid in full.
WITH c AS (SELECT member_no, SUM(charge_amt) AS s FROM card_charge WHERE charge_dt < TIMESTAMP '2024-11-16 00:00:00' GROUP BY member_no),
     p AS (SELECT member_no, SUM(payment_amt) AS s FROM card_payment WHERE payment_dt < TIMESTAMP '2024-11-16 00:00:00' GROUP BY member_no),
     am AS (SELECT member_no, COUNT(DISTINCT strftime(charge_dt, '%Y-%m')) AS n
            FROM card_charge WHERE charge_dt < TIMESTAMP '2024-11-16 00:00:00' GROUP BY member_no),
     pay AS (SELECT statement_no, SUM(payment_amt) AS amt FROM card_payment
             WHERE statement_no IS NOT NULL AND payment_dt < TIMESTAMP '2024-11-16 00:00:00' GROUP BY statement_no),
     st AS (SELECT s.member_no, COUNT(*) AS n,
                   COUNT(*) FILTER (WHERE COALESCE(pay.amt, 0) > 0 AND COALESCE(pay.amt, 0) >= s.statement_amt) AS full_n
            FROM card_statement s LEFT JOIN pay ON s.statement_no = pay.statement_no
           WHERE s.statement_dt < TIMESTAMP '2024-11-16 00:00:00' GROUP BY s.member_no)
SELECT m.member_no,
       CAST(floor(datediff('month', CAST(m.issue_dt AS DATE), DATE '2024-11-15')
                  - CASE WHEN day(DATE '2024-11-15') < day(m.issue_dt) THEN 1 ELSE 0 END) AS INTEGER) AS tenure_months,
       COALESCE(c.s, 0) AS total_charges,
       COALESCE(p.s, 0) AS total_payments,
       COALESCE(am.n, 0) AS active_months,
       COALESCE(c.s, 0) / NULLIF(am.n, 0) AS avg_monthly_charges,
       COALESCE(st.n, 0) AS statements,
       COALESCE(st.full_n, 0) AS statements_paid_in_full
FROM card_member m
LEFT JOIN c ON m.member_no = c.member_no
LEFT JOIN p ON m.member_no = p.member_no
LEFT JOIN am ON m.member_no = am.member_no
LEFT JOIN st ON m.member_no = st.member_no
