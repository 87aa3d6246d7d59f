-- Raw channel spellings with normalized value.
SELECT channel, CAST(count(*) AS BIGINT) AS n_rows, lower(replace(trim(channel, ' '), 'İ', 'i̇')) AS normalized,
       CASE WHEN channel IS NULL THEN NULL ELSE lower(replace(trim(channel, ' '), 'İ', 'i̇')) IN ('paid_search', 'organic_search', 'email', 'social_media', 'direct', 'referral', 'paid_social') END AS accepted
FROM raw_events GROUP BY channel
