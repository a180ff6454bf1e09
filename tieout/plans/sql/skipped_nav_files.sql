-- uses: entity_nav_rows
WITH files AS (
    SELECT entity_level, file_name,
           count(*) FILTER (environment = 'production') AS base_rows,
           count(*) FILTER (environment = 'staging') AS target_rows,
           list(DISTINCT environment) FILTER (NOT list_has_all(string_split(file_header, ','), [
               CASE entity_level WHEN 'accounts' THEN 'Account ID' WHEN 'clients' THEN 'Client ID'
                                 WHEN 'households' THEN 'Household ID' ELSE ',' END,
               'Date', 'Net Deposits', 'Net Additions', 'Gain', 'Fees', 'Expenses', 'Market Value EoP', 'Total Return'
           ])) AS incomplete_in
    FROM entity_nav_rows
    WHERE environment IN ('production', 'staging')
    GROUP BY entity_level, file_name
)
SELECT entity_level, file_name,
       CASE WHEN target_rows = 0 THEN 'no_target' WHEN base_rows = 0 THEN 'no_base'
            WHEN list_contains(incomplete_in, 'production') THEN 'bad_base_header'
            WHEN list_contains(incomplete_in, 'staging') THEN 'bad_target_header' END AS reason,
       base_rows, target_rows
FROM files
WHERE reason IS NOT NULL
