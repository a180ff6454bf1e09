-- uses: build_hierarchy
SELECT account_id, min(household_id) AS household_id FROM build_hierarchy WHERE household_id IS NOT NULL GROUP BY ALL
