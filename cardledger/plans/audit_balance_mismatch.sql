-- Members whose non-NULL stored balance differs from charges minus payments.
WITH c AS (SELECT member_no, SUM(charge_amt) AS s FROM card_charge GROUP BY member_no),
     p AS (SELECT member_no, SUM(payment_amt) AS s FROM card_payment GROUP BY member_no)
SELECT m.member_no, m.curr_balance,
       COALESCE(c.s, 0) AS total_charges,
       COALESCE(p.s, 0) AS total_payments
FROM card_member m
LEFT JOIN c ON m.member_no = c.member_no
LEFT JOIN p ON m.member_no = p.member_no
WHERE m.curr_balance <> COALESCE(c.s, 0) - COALESCE(p.s, 0)
