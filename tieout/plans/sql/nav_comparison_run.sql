-- uses: environment_breaks, environment_break_counts, skipped_nav_files, version_breaks
WITH listed AS (
    SELECT entity_level, 'environment_full' AS report, entity_key FROM compare_environments
    UNION ALL SELECT entity_level, 'environment_breaks', entity_key FROM environment_breaks
    UNION ALL SELECT entity_level, 'environment_counts', entity_key FROM environment_break_counts
    UNION ALL SELECT entity_level, 'skipped_files', NULL FROM skipped_nav_files
    UNION ALL SELECT entity_level, 'version_full', entity_key FROM compare_versions
    UNION ALL SELECT entity_level, 'version_breaks', entity_key FROM version_breaks
)
SELECT entity_level, report, count(listed.report) AS row_count,
       if(report = 'skipped_files', NULL, count(DISTINCT nullif(entity_key, ''))) AS entities
FROM (
    SELECT entity_level, unnest(['environment_full', 'environment_breaks', 'environment_counts', 'skipped_files',
                                 'version_full', 'version_breaks']) AS report
    FROM (SELECT unnest(['accounts', 'clients', 'households']) AS entity_level)
)
LEFT JOIN listed USING (entity_level, report)
GROUP BY entity_level, report
