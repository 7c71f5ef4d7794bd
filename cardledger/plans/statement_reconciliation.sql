-- Statement numbers whose statement and charges disagree.
WITH numbers AS (
    SELECT statement_no FROM card_statement UNION SELECT statement_no FROM card_charge
), compared AS (
    SELECT n.statement_no, s.statement_no AS issued, s.statement_amt,
           ROUND(COALESCE(SUM(c.charge_amt), 0), 2) AS charged_amt,
           COUNT(c.charge_no) AS charge_count,
           COUNT(c.charge_no) FILTER (s.member_no IS NULL OR c.member_no IS NULL OR c.member_no <> s.member_no) AS others
    FROM numbers n
    LEFT JOIN card_statement s ON s.statement_no = n.statement_no
    LEFT JOIN card_charge c ON c.statement_no = n.statement_no
    WHERE n.statement_no IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN issued IS NULL THEN 'no statement'
                   WHEN charge_count = 0 THEN 'no charges'
                   WHEN others > 0 THEN 'other member'
                   WHEN statement_amt IS DISTINCT FROM charged_amt THEN 'amount differs' END AS issue
    FROM compared
)
SELECT statement_no, issue, statement_amt, charged_amt, charge_count, others AS other_member_charges
FROM judged WHERE issue IS NOT NULL
