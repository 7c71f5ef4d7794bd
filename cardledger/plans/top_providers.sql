-- The 10 providers with the highest charge totals, ties by provider number.
WITH t AS (
    SELECT provider_no, COUNT(*) AS charge_count, SUM(charge_amt) AS total_charges
    FROM card_charge WHERE provider_no IS NOT NULL GROUP BY provider_no
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY t.total_charges DESC, t.provider_no) AS INTEGER) AS rank,
       t.provider_no, pr.provider_name, t.charge_count, t.total_charges
FROM t LEFT JOIN card_provider pr ON t.provider_no = pr.provider_no
ORDER BY t.total_charges DESC, t.provider_no
LIMIT 10
