-- Unbilled charges of members billed on 2025-01-31, with their new statement number.
WITH t AS (
    SELECT member_no, ROUND(SUM(charge_amt), 2) AS amt
    FROM card_charge
    WHERE statement_no IS NULL AND member_no IN (SELECT member_no FROM card_member)
    GROUP BY member_no
),
s AS (
    SELECT (SELECT COALESCE(MAX(statement_no), 0) FROM card_statement)
               + ROW_NUMBER() OVER (ORDER BY member_no) AS statement_no, member_no
    FROM t WHERE amt > 0
)
SELECT c.charge_no, c.member_no, s.statement_no
FROM card_charge c JOIN s ON c.member_no = s.member_no
WHERE c.statement_no IS NULL
