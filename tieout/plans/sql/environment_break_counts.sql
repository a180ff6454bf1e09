-- uses: compare_environments
SELECT entity_level, entity_key,
       count(*) FILTER (net_deposits_diff > 1) AS net_deposits_breaks,
       count(*) FILTER (net_additions_diff > 1) AS net_additions_breaks,
       count(*) FILTER (gain_diff > 1) AS gain_breaks,
       count(*) FILTER (fees_diff > 1) AS fees_breaks,
       count(*) FILTER (expenses_diff > 1) AS expenses_breaks,
       count(*) FILTER (market_value_eop_diff > 1) AS market_value_eop_breaks,
       count(*) FILTER (total_return_diff > 1) AS total_return_breaks
FROM compare_environments
WHERE entity_key IS NOT NULL
GROUP BY ALL
