-- Rows breaking each not-null, width, primary-key and foreign-key rule.
SELECT table_name, rule, column_name, CAST(violations AS BIGINT) AS violations FROM (
SELECT 'card_region' AS table_name, 'not_null' AS rule, 'region_no' AS column_name, COUNT(*) AS violations FROM card_region WHERE region_no IS NULL
UNION ALL
SELECT 'card_region' AS table_name, 'not_null' AS rule, 'region_name' AS column_name, COUNT(*) AS violations FROM card_region WHERE region_name IS NULL
UNION ALL
SELECT 'card_region' AS table_name, 'not_null' AS rule, 'street' AS column_name, COUNT(*) AS violations FROM card_region WHERE street IS NULL
UNION ALL
SELECT 'card_region' AS table_name, 'not_null' AS rule, 'city' AS column_name, COUNT(*) AS violations FROM card_region WHERE city IS NULL
UNION ALL
SELECT 'card_region' AS table_name, 'not_null' AS rule, 'state_prov' AS column_name, COUNT(*) AS violations FROM card_region WHERE state_prov IS NULL
UNION ALL
SELECT 'card_region' AS table_name, 'not_null' AS rule, 'country' AS column_name, COUNT(*) AS violations FROM card_region WHERE country IS NULL
UNION ALL
SELECT 'card_region' AS table_name, 'not_null' AS rule, 'mail_code' AS column_name, COUNT(*) AS violations FROM card_region WHERE mail_code IS NULL
UNION ALL
SELECT 'card_region' AS table_name, 'not_null' AS rule, 'phone_no' AS column_name, COUNT(*) AS violations FROM card_region WHERE phone_no IS NULL
UNION ALL
SELECT 'card_region' AS table_name, 'not_null' AS rule, 'region_code' AS column_name, COUNT(*) AS violations FROM card_region WHERE region_code IS NULL
UNION ALL
SELECT 'card_region', 'width', 'region_name', COUNT(*) FROM card_region WHERE length(region_name) > 15
UNION ALL
SELECT 'card_region', 'width', 'street', COUNT(*) FROM card_region WHERE length(street) > 15
UNION ALL
SELECT 'card_region', 'width', 'city', COUNT(*) FROM card_region WHERE length(city) > 15
UNION ALL
SELECT 'card_region', 'width', 'state_prov', COUNT(*) FROM card_region WHERE length(state_prov) > 2
UNION ALL
SELECT 'card_region', 'width', 'country', COUNT(*) FROM card_region WHERE length(country) > 2
UNION ALL
SELECT 'card_region', 'width', 'mail_code', COUNT(*) FROM card_region WHERE length(mail_code) > 10
UNION ALL
SELECT 'card_region', 'width', 'phone_no', COUNT(*) FROM card_region WHERE length(phone_no) > 13
UNION ALL
SELECT 'card_region', 'width', 'region_code', COUNT(*) FROM card_region WHERE length(region_code) > 2
UNION ALL
SELECT 'card_region', 'primary_key', 'region_no', COUNT(*) FROM card_region WHERE region_no IN (SELECT region_no FROM card_region GROUP BY region_no HAVING COUNT(*) > 1)
UNION ALL
SELECT 'card_corporation' AS table_name, 'not_null' AS rule, 'corp_no' AS column_name, COUNT(*) AS violations FROM card_corporation WHERE corp_no IS NULL
UNION ALL
SELECT 'card_corporation' AS table_name, 'not_null' AS rule, 'corp_name' AS column_name, COUNT(*) AS violations FROM card_corporation WHERE corp_name IS NULL
UNION ALL
SELECT 'card_corporation' AS table_name, 'not_null' AS rule, 'street' AS column_name, COUNT(*) AS violations FROM card_corporation WHERE street IS NULL
UNION ALL
SELECT 'card_corporation' AS table_name, 'not_null' AS rule, 'city' AS column_name, COUNT(*) AS violations FROM card_corporation WHERE city IS NULL
UNION ALL
SELECT 'card_corporation' AS table_name, 'not_null' AS rule, 'state_prov' AS column_name, COUNT(*) AS violations FROM card_corporation WHERE state_prov IS NULL
UNION ALL
SELECT 'card_corporation' AS table_name, 'not_null' AS rule, 'country' AS column_name, COUNT(*) AS violations FROM card_corporation WHERE country IS NULL
UNION ALL
SELECT 'card_corporation' AS table_name, 'not_null' AS rule, 'mail_code' AS column_name, COUNT(*) AS violations FROM card_corporation WHERE mail_code IS NULL
UNION ALL
SELECT 'card_corporation' AS table_name, 'not_null' AS rule, 'phone_no' AS column_name, COUNT(*) AS violations FROM card_corporation WHERE phone_no IS NULL
UNION ALL
SELECT 'card_corporation' AS table_name, 'not_null' AS rule, 'expr_dt' AS column_name, COUNT(*) AS violations FROM card_corporation WHERE expr_dt IS NULL
UNION ALL
SELECT 'card_corporation' AS table_name, 'not_null' AS rule, 'region_no' AS column_name, COUNT(*) AS violations FROM card_corporation WHERE region_no IS NULL
UNION ALL
SELECT 'card_corporation' AS table_name, 'not_null' AS rule, 'corp_code' AS column_name, COUNT(*) AS violations FROM card_corporation WHERE corp_code IS NULL
UNION ALL
SELECT 'card_corporation', 'width', 'corp_name', COUNT(*) FROM card_corporation WHERE length(corp_name) > 31
UNION ALL
SELECT 'card_corporation', 'width', 'street', COUNT(*) FROM card_corporation WHERE length(street) > 15
UNION ALL
SELECT 'card_corporation', 'width', 'city', COUNT(*) FROM card_corporation WHERE length(city) > 15
UNION ALL
SELECT 'card_corporation', 'width', 'state_prov', COUNT(*) FROM card_corporation WHERE length(state_prov) > 2
UNION ALL
SELECT 'card_corporation', 'width', 'country', COUNT(*) FROM card_corporation WHERE length(country) > 2
UNION ALL
SELECT 'card_corporation', 'width', 'mail_code', COUNT(*) FROM card_corporation WHERE length(mail_code) > 10
UNION ALL
SELECT 'card_corporation', 'width', 'phone_no', COUNT(*) FROM card_corporation WHERE length(phone_no) > 13
UNION ALL
SELECT 'card_corporation', 'width', 'corp_code', COUNT(*) FROM card_corporation WHERE length(corp_code) > 2
UNION ALL
SELECT 'card_corporation', 'primary_key', 'corp_no', COUNT(*) FROM card_corporation WHERE corp_no IN (SELECT corp_no FROM card_corporation GROUP BY corp_no HAVING COUNT(*) > 1)
UNION ALL
SELECT 'card_provider' AS table_name, 'not_null' AS rule, 'provider_no' AS column_name, COUNT(*) AS violations FROM card_provider WHERE provider_no IS NULL
UNION ALL
SELECT 'card_provider' AS table_name, 'not_null' AS rule, 'provider_name' AS column_name, COUNT(*) AS violations FROM card_provider WHERE provider_name IS NULL
UNION ALL
SELECT 'card_provider' AS table_name, 'not_null' AS rule, 'street' AS column_name, COUNT(*) AS violations FROM card_provider WHERE street IS NULL
UNION ALL
SELECT 'card_provider' AS table_name, 'not_null' AS rule, 'city' AS column_name, COUNT(*) AS violations FROM card_provider WHERE city IS NULL
UNION ALL
SELECT 'card_provider' AS table_name, 'not_null' AS rule, 'state_prov' AS column_name, COUNT(*) AS violations FROM card_provider WHERE state_prov IS NULL
UNION ALL
SELECT 'card_provider' AS table_name, 'not_null' AS rule, 'mail_code' AS column_name, COUNT(*) AS violations FROM card_provider WHERE mail_code IS NULL
UNION ALL
SELECT 'card_provider' AS table_name, 'not_null' AS rule, 'country' AS column_name, COUNT(*) AS violations FROM card_provider WHERE country IS NULL
UNION ALL
SELECT 'card_provider' AS table_name, 'not_null' AS rule, 'phone_no' AS column_name, COUNT(*) AS violations FROM card_provider WHERE phone_no IS NULL
UNION ALL
SELECT 'card_provider' AS table_name, 'not_null' AS rule, 'issue_dt' AS column_name, COUNT(*) AS violations FROM card_provider WHERE issue_dt IS NULL
UNION ALL
SELECT 'card_provider' AS table_name, 'not_null' AS rule, 'expr_dt' AS column_name, COUNT(*) AS violations FROM card_provider WHERE expr_dt IS NULL
UNION ALL
SELECT 'card_provider' AS table_name, 'not_null' AS rule, 'region_no' AS column_name, COUNT(*) AS violations FROM card_provider WHERE region_no IS NULL
UNION ALL
SELECT 'card_provider' AS table_name, 'not_null' AS rule, 'provider_code' AS column_name, COUNT(*) AS violations FROM card_provider WHERE provider_code IS NULL
UNION ALL
SELECT 'card_provider', 'width', 'provider_name', COUNT(*) FROM card_provider WHERE length(provider_name) > 15
UNION ALL
SELECT 'card_provider', 'width', 'street', COUNT(*) FROM card_provider WHERE length(street) > 15
UNION ALL
SELECT 'card_provider', 'width', 'city', COUNT(*) FROM card_provider WHERE length(city) > 15
UNION ALL
SELECT 'card_provider', 'width', 'state_prov', COUNT(*) FROM card_provider WHERE length(state_prov) > 2
UNION ALL
SELECT 'card_provider', 'width', 'mail_code', COUNT(*) FROM card_provider WHERE length(mail_code) > 10
UNION ALL
SELECT 'card_provider', 'width', 'country', COUNT(*) FROM card_provider WHERE length(country) > 2
UNION ALL
SELECT 'card_provider', 'width', 'phone_no', COUNT(*) FROM card_provider WHERE length(phone_no) > 13
UNION ALL
SELECT 'card_provider', 'width', 'provider_code', COUNT(*) FROM card_provider WHERE length(provider_code) > 2
UNION ALL
SELECT 'card_provider', 'primary_key', 'provider_no', COUNT(*) FROM card_provider WHERE provider_no IN (SELECT provider_no FROM card_provider GROUP BY provider_no HAVING COUNT(*) > 1)
UNION ALL
SELECT 'card_category' AS table_name, 'not_null' AS rule, 'category_no' AS column_name, COUNT(*) AS violations FROM card_category WHERE category_no IS NULL
UNION ALL
SELECT 'card_category' AS table_name, 'not_null' AS rule, 'category_desc' AS column_name, COUNT(*) AS violations FROM card_category WHERE category_desc IS NULL
UNION ALL
SELECT 'card_category' AS table_name, 'not_null' AS rule, 'category_code' AS column_name, COUNT(*) AS violations FROM card_category WHERE category_code IS NULL
UNION ALL
SELECT 'card_category', 'width', 'category_desc', COUNT(*) FROM card_category WHERE length(category_desc) > 31
UNION ALL
SELECT 'card_category', 'width', 'category_code', COUNT(*) FROM card_category WHERE length(category_code) > 2
UNION ALL
SELECT 'card_category', 'primary_key', 'category_no', COUNT(*) FROM card_category WHERE category_no IN (SELECT category_no FROM card_category GROUP BY category_no HAVING COUNT(*) > 1)
UNION ALL
SELECT 'card_member' AS table_name, 'not_null' AS rule, 'member_no' AS column_name, COUNT(*) AS violations FROM card_member WHERE member_no IS NULL
UNION ALL
SELECT 'card_member', 'width', 'lastname', COUNT(*) FROM card_member WHERE length(lastname) > 15
UNION ALL
SELECT 'card_member', 'width', 'firstname', COUNT(*) FROM card_member WHERE length(firstname) > 15
UNION ALL
SELECT 'card_member', 'width', 'middleinitial', COUNT(*) FROM card_member WHERE length(middleinitial) > 1
UNION ALL
SELECT 'card_member', 'width', 'street', COUNT(*) FROM card_member WHERE length(street) > 15
UNION ALL
SELECT 'card_member', 'width', 'city', COUNT(*) FROM card_member WHERE length(city) > 15
UNION ALL
SELECT 'card_member', 'width', 'state_prov', COUNT(*) FROM card_member WHERE length(state_prov) > 2
UNION ALL
SELECT 'card_member', 'width', 'country', COUNT(*) FROM card_member WHERE length(country) > 2
UNION ALL
SELECT 'card_member', 'width', 'mail_code', COUNT(*) FROM card_member WHERE length(mail_code) > 10
UNION ALL
SELECT 'card_member', 'width', 'phone_no', COUNT(*) FROM card_member WHERE length(phone_no) > 13
UNION ALL
SELECT 'card_member', 'width', 'member_code', COUNT(*) FROM card_member WHERE length(member_code) > 2
UNION ALL
SELECT 'card_member', 'primary_key', 'member_no', COUNT(*) FROM card_member WHERE member_no IN (SELECT member_no FROM card_member GROUP BY member_no HAVING COUNT(*) > 1)
UNION ALL
SELECT 'card_charge' AS table_name, 'not_null' AS rule, 'charge_no' AS column_name, COUNT(*) AS violations FROM card_charge WHERE charge_no IS NULL
UNION ALL
SELECT 'card_charge', 'width', 'charge_code', COUNT(*) FROM card_charge WHERE length(charge_code) > 2
UNION ALL
SELECT 'card_charge', 'primary_key', 'charge_no', COUNT(*) FROM card_charge WHERE charge_no IN (SELECT charge_no FROM card_charge GROUP BY charge_no HAVING COUNT(*) > 1)
UNION ALL
SELECT 'card_statement' AS table_name, 'not_null' AS rule, 'statement_no' AS column_name, COUNT(*) AS violations FROM card_statement WHERE statement_no IS NULL
UNION ALL
SELECT 'card_statement', 'width', 'statement_code', COUNT(*) FROM card_statement WHERE length(statement_code) > 3
UNION ALL
SELECT 'card_statement', 'primary_key', 'statement_no', COUNT(*) FROM card_statement WHERE statement_no IN (SELECT statement_no FROM card_statement GROUP BY statement_no HAVING COUNT(*) > 1)
UNION ALL
SELECT 'card_payment' AS table_name, 'not_null' AS rule, 'payment_no' AS column_name, COUNT(*) AS violations FROM card_payment WHERE payment_no IS NULL
UNION ALL
SELECT 'card_payment', 'width', 'payment_code', COUNT(*) FROM card_payment WHERE length(payment_code) > 2
UNION ALL
SELECT 'card_payment', 'primary_key', 'payment_no', COUNT(*) FROM card_payment WHERE payment_no IN (SELECT payment_no FROM card_payment GROUP BY payment_no HAVING COUNT(*) > 1)
UNION ALL
SELECT 'card_corporation', 'foreign_key', 'region_no', COUNT(*) FROM card_corporation WHERE region_no IS NOT NULL AND region_no NOT IN (SELECT region_no FROM card_region WHERE region_no IS NOT NULL)
UNION ALL
SELECT 'card_provider', 'foreign_key', 'region_no', COUNT(*) FROM card_provider WHERE region_no IS NOT NULL AND region_no NOT IN (SELECT region_no FROM card_region WHERE region_no IS NOT NULL)
UNION ALL
SELECT 'card_member', 'foreign_key', 'region_no', COUNT(*) FROM card_member WHERE region_no IS NOT NULL AND region_no NOT IN (SELECT region_no FROM card_region WHERE region_no IS NOT NULL)
UNION ALL
SELECT 'card_member', 'foreign_key', 'corp_no', COUNT(*) FROM card_member WHERE corp_no IS NOT NULL AND corp_no NOT IN (SELECT corp_no FROM card_corporation WHERE corp_no IS NOT NULL)
UNION ALL
SELECT 'card_charge', 'foreign_key', 'provider_no', COUNT(*) FROM card_charge WHERE provider_no IS NOT NULL AND provider_no NOT IN (SELECT provider_no FROM card_provider WHERE provider_no IS NOT NULL)
UNION ALL
SELECT 'card_charge', 'foreign_key', 'category_no', COUNT(*) FROM card_charge WHERE category_no IS NOT NULL AND category_no NOT IN (SELECT category_no FROM card_category WHERE category_no IS NOT NULL)
UNION ALL
SELECT 'card_charge', 'foreign_key', 'member_no', COUNT(*) FROM card_charge WHERE member_no IS NOT NULL AND member_no NOT IN (SELECT member_no FROM card_member WHERE member_no IS NOT NULL)
UNION ALL
SELECT 'card_payment', 'foreign_key', 'member_no', COUNT(*) FROM card_payment WHERE member_no IS NOT NULL AND member_no NOT IN (SELECT member_no FROM card_member WHERE member_no IS NOT NULL)
UNION ALL
SELECT 'card_statement', 'foreign_key', 'member_no', COUNT(*) FROM card_statement WHERE member_no IS NOT NULL AND member_no NOT IN (SELECT member_no FROM card_member WHERE member_no IS NOT NULL)
UNION ALL
SELECT 'card_charge', 'foreign_key', 'statement_no', COUNT(*) FROM card_charge WHERE statement_no IS NOT NULL AND statement_no NOT IN (SELECT statement_no FROM card_statement WHERE statement_no IS NOT NULL)
UNION ALL
SELECT 'card_payment', 'foreign_key', 'statement_no', COUNT(*) FROM card_payment WHERE statement_no IS NOT NULL AND statement_no NOT IN (SELECT statement_no FROM card_statement WHERE statement_no IS NOT NULL)
) WHERE violations > 0
