-- Campaigns with several raw spellings.
WITH t AS (SELECT campaign, count(*) AS n FROM raw_events WHERE campaign IS NOT NULL GROUP BY campaign),
s AS (SELECT campaign, count(*) AS n FROM ad_spend WHERE campaign IS NOT NULL GROUP BY campaign)
SELECT 'touches' AS source, lower(replace(trim(campaign, ' '), 'İ', 'i̇')) AS normalized, CAST(count(*) AS BIGINT) AS spellings, CAST(sum(n) AS BIGINT) AS n_rows
FROM t GROUP BY lower(replace(trim(campaign, ' '), 'İ', 'i̇')) HAVING count(*) >= 2
UNION ALL
SELECT 'spend', lower(replace(trim(campaign, ' '), 'İ', 'i̇')), CAST(count(*) AS BIGINT), CAST(sum(n) AS BIGINT)
FROM s GROUP BY lower(replace(trim(campaign, ' '), 'İ', 'i̇')) HAVING count(*) >= 2
