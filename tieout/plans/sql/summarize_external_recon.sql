-- uses: external_verdicts, build_hierarchy
WITH counted AS (
    SELECT h.*, units_reconciled AS units_ok, price_reconciled AS price_ok, mv_reconciled AS mv_ok
    FROM external_verdicts r
    JOIN build_hierarchy h USING (account_id)
    LEFT JOIN (
        SELECT DISTINCT security_id, security_type_code FROM custodian_securities
        WHERE snapshot_date = (SELECT max(snapshot_date) FROM custodian_securities)
    ) s ON r.security_id IS NOT DISTINCT FROM s.security_id
)
SELECT entity_level, account_id, account_name, custodian, client_id, household_id, count(*) AS positions,
       count(*) FILTER (NOT units_ok) AS units_breaks, count(*) FILTER (NOT price_ok) AS price_breaks,
       count(*) FILTER (NOT mv_ok) AS mv_breaks, count(*) FILTER (NOT (units_ok AND price_ok AND mv_ok)) AS any_breaks
FROM (
    SELECT 'accounts' AS entity_level, * FROM counted
    WHERE account_name IS NOT NULL AND custodian IS NOT NULL AND client_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'clients' AS entity_level, * EXCLUDE (account_id, account_name, custodian) FROM counted WHERE client_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'households' AS entity_level, * EXCLUDE (account_id, account_name, custodian, client_id) FROM counted
)
WHERE household_id IS NOT NULL
GROUP BY ALL
