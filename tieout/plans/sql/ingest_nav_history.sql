-- uses: fetch_entity_reports, nav_report_rows
SELECT entity_level, entity_key, r.* FROM fetch_entity_reports JOIN nav_report_rows r USING (reply_id) WHERE outcome = 'ok'
