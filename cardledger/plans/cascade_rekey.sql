-- Region numbers after renumbering 9 to 19 and 3 to 13, carried into children.
SELECT 'card_region' AS table_name,
       CASE region_no WHEN 9 THEN 19 WHEN 3 THEN 13 ELSE region_no END AS key_no,
       CASE region_no WHEN 9 THEN 19 WHEN 3 THEN 13 ELSE region_no END AS region_no
FROM card_region
UNION ALL
SELECT 'card_corporation', corp_no, CASE region_no WHEN 9 THEN 19 WHEN 3 THEN 13 ELSE region_no END
FROM card_corporation
UNION ALL
SELECT 'card_provider', provider_no, CASE region_no WHEN 9 THEN 19 WHEN 3 THEN 13 ELSE region_no END
FROM card_provider
