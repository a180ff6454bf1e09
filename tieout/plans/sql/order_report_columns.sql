-- uses: report_categories
WITH metrics AS (
    SELECT reply_id, place, metric ->> 'slug' AS slug, coalesce((metric ->> 'order')::DOUBLE, 0) AS rank,
           try_strptime(trim(metric ->> '$.date_range.start_date'), ['%Y-%m-%d', '%Y%m%d'])::DATE AS first_day,
           try_strptime(trim(metric ->> '$.date_range.end_date'), ['%Y-%m-%d', '%Y%m%d'])::DATE AS last_day
    FROM (
        SELECT reply_id, unnest(selected) AS metric, generate_subscripts(selected, 1) AS place
        FROM (SELECT reply_id, json_extract(request, '$.metrics.selected[*]') AS selected FROM parsed_reports)
    )
), labels AS (
    SELECT reply_id, coalesce(if(slug LIKE '%custom-period', slug || '|from_' || first_day || '_to_' || last_day, NULL), slug) AS top_id,
           arg_max(rank, place) AS rank
    FROM metrics
    GROUP BY ALL
)
SELECT reply_id, column_no, category_id,
       (row_number() OVER (PARTITION BY reply_id ORDER BY rank NULLS FIRST, column_no))::INTEGER AS display_no,
       rank IS NOT NULL AS requested
FROM report_categories LEFT JOIN labels USING (reply_id, top_id)
