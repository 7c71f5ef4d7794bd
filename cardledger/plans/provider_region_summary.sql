-- Charges by the region of their provider; regions without charges show zeros.
WITH c AS (
    SELECT pr.region_no, COUNT(*) AS n, SUM(ch.charge_amt) AS amt,
           COUNT(DISTINCT ch.member_no) AS members, COUNT(DISTINCT ch.provider_no) AS providers
    FROM card_charge ch JOIN card_provider pr ON ch.provider_no = pr.provider_no
    GROUP BY pr.region_no
)
SELECT r.region_no, r.region_name,
       COALESCE(c.providers, 0) AS provider_count,
       COALESCE(c.members, 0) AS member_count,
       COALESCE(c.n, 0) AS charge_count,
       COALESCE(c.amt, 0) AS total_charges
FROM card_region r LEFT JOIN c ON r.region_no = c.region_no
