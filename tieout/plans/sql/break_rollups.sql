-- uses: summarize_breaks
SELECT entity_level, account_id, account_name, custodian, client_id, household_id,
       sum(positions)::BIGINT AS positions, sum(units_breaks)::BIGINT AS units_breaks,
       sum(price_breaks)::BIGINT AS price_breaks, sum(mv_breaks)::BIGINT AS mv_breaks,
       sum(any_breaks)::BIGINT AS any_breaks
FROM (
    SELECT 'accounts' AS entity_level, *
    FROM summarize_breaks
    WHERE account_name IS NOT NULL AND custodian IS NOT NULL AND client_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'clients' AS entity_level, * EXCLUDE (account_id, account_name, custodian)
    FROM summarize_breaks
    WHERE client_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'households' AS entity_level, * EXCLUDE (account_id, account_name, custodian, client_id)
    FROM summarize_breaks
)
WHERE household_id IS NOT NULL
GROUP BY ALL
