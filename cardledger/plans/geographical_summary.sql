-- Member totals by (region, corporation), by region and by corporation.
WITH c AS (SELECT member_no, SUM(charge_amt) AS s FROM card_charge GROUP BY member_no),
     p AS (SELECT member_no, SUM(payment_amt) AS s FROM card_payment GROUP BY member_no),
     t AS (
    SELECT m.member_no, m.region_no, m.corp_no, COALESCE(c.s, 0) AS charges, COALESCE(p.s, 0) AS payments
    FROM card_member m LEFT JOIN c ON m.member_no = c.member_no LEFT JOIN p ON m.member_no = p.member_no
)
SELECT 'region_corp' AS level, region_no, corp_no, COUNT(*) AS member_count,
       SUM(charges) AS total_charges, SUM(payments) AS total_payments
FROM t GROUP BY region_no, corp_no
UNION ALL
SELECT 'region', region_no, NULL, COUNT(*), SUM(charges), SUM(payments) FROM t GROUP BY region_no
UNION ALL
SELECT 'corp', NULL, corp_no, COUNT(*), SUM(charges), SUM(payments) FROM t GROUP BY corp_no
