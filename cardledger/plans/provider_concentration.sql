-- Share of each category's monthly charges taken by its five largest providers.
WITH c AS (
    SELECT category_no, strftime(charge_dt, '%Y-%m') AS month, provider_no, COALESCE(charge_amt, 0) AS amt
    FROM card_charge
    WHERE charge_dt IS NOT NULL AND category_no IN (SELECT category_no FROM card_category)
), ranked AS (
    SELECT category_no, month, provider_no, SUM(amt) AS amt,
           ROW_NUMBER() OVER (PARTITION BY category_no, month ORDER BY SUM(amt) DESC, provider_no) AS place
    FROM c WHERE provider_no IS NOT NULL GROUP BY category_no, month, provider_no
), whole AS (
    SELECT category_no, month, SUM(amt) AS total, COUNT(DISTINCT provider_no) AS providers FROM c GROUP BY ALL
)
SELECT w.category_no, w.month, w.total AS total_charges, w.providers AS provider_count,
       MAX(r.provider_no) FILTER (r.place = 1) AS top_provider_no,
       CASE WHEN w.total > 0 THEN CAST(SUM(r.amt) FILTER (r.place = 1) AS DOUBLE) / CAST(w.total AS DOUBLE) END AS top_share,
       CASE WHEN w.total > 0 THEN CAST(SUM(r.amt) FILTER (r.place <= 5) AS DOUBLE) / CAST(w.total AS DOUBLE) END AS top_k_share
FROM whole w LEFT JOIN ranked r ON r.category_no = w.category_no AND r.month = w.month
GROUP BY w.category_no, w.month, w.total, w.providers
