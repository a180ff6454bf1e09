-- uses: reconcile_positions, build_hierarchy
WITH counted AS (
    SELECT * REPLACE (replace(category, 'Non Marketable', 'Non-marketable') AS category)
    FROM reconcile_positions
    WHERE account_id IS NOT NULL
), grid AS (
    SELECT account_id, unnest((SELECT list(DISTINCT category) FROM counted)) AS category
    FROM (SELECT DISTINCT account_id FROM counted)
), counts AS (
    SELECT account_id, category, count(mv_reconciled) AS positions,
           count(*) FILTER (NOT units_reconciled) AS units_breaks,
           count(*) FILTER (NOT price_reconciled) AS price_breaks,
           count(*) FILTER (NOT mv_reconciled) AS mv_breaks,
           count(*) FILTER (NOT (units_reconciled AND price_reconciled AND mv_reconciled)) AS any_breaks
    FROM grid LEFT JOIN counted USING (account_id, category)
    GROUP BY ALL
)
SELECT account_id, account_name, custodian, client_id, household_id, counts.* EXCLUDE (account_id)
FROM counts LEFT JOIN build_hierarchy USING (account_id)
