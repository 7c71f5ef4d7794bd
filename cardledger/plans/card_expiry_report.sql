-- Entities whose expiry falls in [2024-11-15, 2025-02-13), counted per region.
SELECT 'member' AS entity, region_no, COUNT(*) AS expiring FROM card_member
WHERE expr_dt >= TIMESTAMP '2024-11-15 00:00:00' AND expr_dt < TIMESTAMP '2025-02-13 00:00:00' GROUP BY region_no
UNION ALL
SELECT 'corporation', region_no, COUNT(*) FROM card_corporation
WHERE expr_dt >= TIMESTAMP '2024-11-15 00:00:00' AND expr_dt < TIMESTAMP '2025-02-13 00:00:00' GROUP BY region_no
UNION ALL
SELECT 'provider', region_no, COUNT(*) FROM card_provider
WHERE expr_dt >= TIMESTAMP '2024-11-15 00:00:00' AND expr_dt < TIMESTAMP '2025-02-13 00:00:00' GROUP BY region_no
