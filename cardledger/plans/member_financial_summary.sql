-- Lifetime totals and latest activity for every member.
WITH c AS (SELECT member_no, SUM(charge_amt) AS s, MAX(charge_dt) AS last_dt FROM card_charge GROUP BY member_no),
     p AS (SELECT member_no, SUM(payment_amt) AS s, MAX(payment_dt) AS last_dt FROM card_payment GROUP BY member_no)
SELECT m.member_no,
       COALESCE(c.s, 0) AS total_charges,
       COALESCE(p.s, 0) AS total_payments,
       COALESCE(c.s, 0) - COALESCE(p.s, 0) AS outstanding_balance,
       c.last_dt AS last_charge_dt,
       p.last_dt AS last_payment_dt
FROM card_member m
LEFT JOIN c ON m.member_no = c.member_no
LEFT JOIN p ON m.member_no = p.member_no
