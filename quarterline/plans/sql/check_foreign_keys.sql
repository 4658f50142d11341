-- Data files that no landed pull record lists.
WITH files AS (
    SELECT 'survey_extract' AS table_name, source_file, CAST(count(*) AS BIGINT) AS rows FROM survey_extract GROUP BY source_file UNION ALL SELECT 'gdp_growth_wide' AS table_name, source_file, CAST(count(*) AS BIGINT) AS rows FROM gdp_growth_wide GROUP BY source_file UNION ALL SELECT 'gdp_level_wide' AS table_name, source_file, CAST(count(*) AS BIGINT) AS rows FROM gdp_level_wide GROUP BY source_file UNION ALL SELECT 'cpi_current_wide' AS table_name, source_file, CAST(count(*) AS BIGINT) AS rows FROM cpi_current_wide GROUP BY source_file UNION ALL SELECT 'cpi_history_wide' AS table_name, source_file, CAST(count(*) AS BIGINT) AS rows FROM cpi_history_wide GROUP BY source_file UNION ALL SELECT 'inflation_wide' AS table_name, source_file, CAST(count(*) AS BIGINT) AS rows FROM inflation_wide GROUP BY source_file
)
SELECT table_name, source_file, rows
FROM files f
WHERE NOT EXISTS (SELECT 1 FROM pull_log p
                  WHERE p.http_status = 200 AND p.output_file = f.source_file)
