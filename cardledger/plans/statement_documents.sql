-- Lines of the bills of 31 October 2024.
WITH bills AS (
    SELECT statement_no, member_no,
           (SELECT MAX(CAST(p.statement_dt AS DATE)) FROM card_statement p
            WHERE p.member_no = s.member_no AND CAST(p.statement_dt AS DATE) < DATE '2024-10-31') AS previous_dt
    FROM card_statement s
    WHERE CAST(statement_dt AS DATE) = DATE '2024-10-31' AND member_no IN (SELECT member_no FROM card_member)
), lines AS (
    SELECT b.statement_no, 'charge' AS kind, charge_no AS source_no, charge_dt AS line_dt, provider_name, charge_amt AS amount
    FROM bills b JOIN card_charge c ON c.statement_no = b.statement_no AND c.member_no = b.member_no
    LEFT JOIN card_provider p ON p.provider_no = c.provider_no
    UNION ALL
    SELECT b.statement_no, 'payment', payment_no, payment_dt, NULL, payment_amt
    FROM bills b JOIN card_payment p ON p.member_no = b.member_no
    WHERE CAST(payment_dt AS DATE) <= DATE '2024-10-31' AND (previous_dt IS NULL OR CAST(payment_dt AS DATE) > previous_dt)
)
SELECT statement_no,
       CAST(ROW_NUMBER() OVER (PARTITION BY statement_no ORDER BY kind, line_dt NULLS FIRST, source_no) AS INTEGER) AS line_no,
       kind, source_no, line_dt, provider_name, amount
FROM lines
