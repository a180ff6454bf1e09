WITH links AS (
    SELECT 'accounts' AS entity_level, account_code AS entity_key, snapshot_date, 'custodian' AS link, custodian_name AS target
    FROM custodian_accounts
    UNION ALL
    SELECT 'accounts', account_code, snapshot_date, 'client', client_code FROM custodian_accounts
    UNION ALL
    SELECT 'clients', client_id, snapshot_date, 'household', household_id FROM custodian_clients
)
SELECT entity_level, entity_key, lag(snapshot_date) OVER by_day AS last_listed_on, snapshot_date AS changed_on, link,
       lag(min(target)) OVER by_day AS before, min(target) AS after
FROM links
WHERE entity_key IS NOT NULL
GROUP BY entity_level, entity_key, link, snapshot_date
WINDOW by_day AS (PARTITION BY entity_level, entity_key, link ORDER BY snapshot_date)
QUALIFY last_listed_on IS NOT NULL AND before IS DISTINCT FROM after
