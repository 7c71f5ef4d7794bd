-- Keys left after deleting regions 3 and 9 with their corporations and providers.
SELECT 'card_region' AS table_name, region_no AS key_no FROM card_region WHERE region_no NOT IN (3, 9)
UNION ALL
SELECT 'card_corporation', corp_no FROM card_corporation WHERE region_no NOT IN (3, 9)
UNION ALL
SELECT 'card_provider', provider_no FROM card_provider WHERE region_no NOT IN (3, 9)
