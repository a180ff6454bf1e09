-- uses: report_categories
SELECT * EXCLUDE (top_id) FROM report_categories
