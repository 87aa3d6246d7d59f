-- Spend lines written as CSV and loaded back are unchanged.
SELECT spend_date, channel, campaign, spend_usd, impressions FROM ad_spend
