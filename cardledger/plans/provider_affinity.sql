-- Pairs of providers with ten or more common members.
WITH used AS (
    SELECT DISTINCT member_no, provider_no FROM card_charge
    WHERE member_no IN (SELECT member_no FROM card_member) AND provider_no IN (SELECT provider_no FROM card_provider)
), sizes AS (SELECT provider_no, COUNT(*) AS members FROM used GROUP BY provider_no)
SELECT a.provider_no AS provider_a, b.provider_no AS provider_b, COUNT(*) AS shared_members,
       ANY_VALUE(sa.members) AS members_a, ANY_VALUE(sb.members) AS members_b,
       CAST(COUNT(*) AS DOUBLE) * (SELECT COUNT(DISTINCT member_no) FROM used)
           / (ANY_VALUE(sa.members) * ANY_VALUE(sb.members)) AS lift
FROM used a
JOIN used b ON a.member_no = b.member_no AND a.provider_no < b.provider_no
JOIN sizes sa ON sa.provider_no = a.provider_no
JOIN sizes sb ON sb.provider_no = b.provider_no
GROUP BY a.provider_no, b.provider_no
HAVING COUNT(*) >= 10
