-- Spend lines with positive spend.
SELECT * FROM ad_spend WHERE spend_usd > 0
