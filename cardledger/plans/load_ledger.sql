-- Row counts of the eight conformed tables.
SELECT 'card_region' AS table_name, COUNT(*) AS row_count FROM card_region
UNION ALL SELECT 'card_corporation', COUNT(*) FROM card_corporation
UNION ALL SELECT 'card_provider', COUNT(*) FROM card_provider
UNION ALL SELECT 'card_category', COUNT(*) FROM card_category
UNION ALL SELECT 'card_member', COUNT(*) FROM card_member
UNION ALL SELECT 'card_charge', COUNT(*) FROM card_charge
UNION ALL SELECT 'card_statement', COUNT(*) FROM card_statement
UNION ALL SELECT 'card_payment', COUNT(*) FROM card_payment
