-- Files, current rows, data columns and layout of each extract.
WITH landed AS (
    SELECT name, output_file, chunk, chunks_total, retrieved_at_utc,
           DATE '1970-01-01' + CAST(floor(epoch(retrieved_at_utc) / 86400) AS INTEGER) AS day
    FROM pull_log
    WHERE http_status = 200 AND output_file IS NOT NULL
),
pull_day AS (
    SELECT name, max(day) AS pull_day FROM landed GROUP BY name
),
current_files AS (
    SELECT DISTINCT l.output_file
    FROM landed l JOIN pull_day d ON l.name = d.name AND l.day = d.pull_day
)
SELECT 'survey_extract' AS table_name, CAST(count(DISTINCT source_file) AS BIGINT) AS files,
       CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns
             WHERE table_name = 'survey_extract' AND column_name NOT IN ('source_file', 'row_no', 'region', 'geolocation', 'sex', 'year', 'month', 'industry', 'commodity_description')) AS INTEGER)
           AS data_columns,
       CASE WHEN (SELECT count(*) FROM information_schema.columns
                  WHERE table_name = 'survey_extract' AND column_name NOT IN ('source_file', 'row_no', 'region', 'geolocation', 'sex', 'year', 'month', 'industry', 'commodity_description')) > 12
            THEN 'wide' ELSE 'long' END AS layout
FROM survey_extract WHERE source_file IN (SELECT output_file FROM current_files)
UNION ALL
SELECT 'gdp_growth_wide' AS table_name, CAST(count(DISTINCT source_file) AS BIGINT) AS files,
       CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns
             WHERE table_name = 'gdp_growth_wide' AND column_name NOT IN ('source_file', 'row_no', 'region', 'geolocation', 'sex', 'year', 'month', 'industry', 'commodity_description')) AS INTEGER)
           AS data_columns,
       CASE WHEN (SELECT count(*) FROM information_schema.columns
                  WHERE table_name = 'gdp_growth_wide' AND column_name NOT IN ('source_file', 'row_no', 'region', 'geolocation', 'sex', 'year', 'month', 'industry', 'commodity_description')) > 12
            THEN 'wide' ELSE 'long' END AS layout
FROM gdp_growth_wide WHERE source_file IN (SELECT output_file FROM current_files)
UNION ALL
SELECT 'gdp_level_wide' AS table_name, CAST(count(DISTINCT source_file) AS BIGINT) AS files,
       CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns
             WHERE table_name = 'gdp_level_wide' AND column_name NOT IN ('source_file', 'row_no', 'region', 'geolocation', 'sex', 'year', 'month', 'industry', 'commodity_description')) AS INTEGER)
           AS data_columns,
       CASE WHEN (SELECT count(*) FROM information_schema.columns
                  WHERE table_name = 'gdp_level_wide' AND column_name NOT IN ('source_file', 'row_no', 'region', 'geolocation', 'sex', 'year', 'month', 'industry', 'commodity_description')) > 12
            THEN 'wide' ELSE 'long' END AS layout
FROM gdp_level_wide WHERE source_file IN (SELECT output_file FROM current_files)
UNION ALL
SELECT 'cpi_current_wide' AS table_name, CAST(count(DISTINCT source_file) AS BIGINT) AS files,
       CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns
             WHERE table_name = 'cpi_current_wide' AND column_name NOT IN ('source_file', 'row_no', 'region', 'geolocation', 'sex', 'year', 'month', 'industry', 'commodity_description')) AS INTEGER)
           AS data_columns,
       CASE WHEN (SELECT count(*) FROM information_schema.columns
                  WHERE table_name = 'cpi_current_wide' AND column_name NOT IN ('source_file', 'row_no', 'region', 'geolocation', 'sex', 'year', 'month', 'industry', 'commodity_description')) > 12
            THEN 'wide' ELSE 'long' END AS layout
FROM cpi_current_wide WHERE source_file IN (SELECT output_file FROM current_files)
UNION ALL
SELECT 'cpi_history_wide' AS table_name, CAST(count(DISTINCT source_file) AS BIGINT) AS files,
       CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns
             WHERE table_name = 'cpi_history_wide' AND column_name NOT IN ('source_file', 'row_no', 'region', 'geolocation', 'sex', 'year', 'month', 'industry', 'commodity_description')) AS INTEGER)
           AS data_columns,
       CASE WHEN (SELECT count(*) FROM information_schema.columns
                  WHERE table_name = 'cpi_history_wide' AND column_name NOT IN ('source_file', 'row_no', 'region', 'geolocation', 'sex', 'year', 'month', 'industry', 'commodity_description')) > 12
            THEN 'wide' ELSE 'long' END AS layout
FROM cpi_history_wide WHERE source_file IN (SELECT output_file FROM current_files)
UNION ALL
SELECT 'inflation_wide' AS table_name, CAST(count(DISTINCT source_file) AS BIGINT) AS files,
       CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns
             WHERE table_name = 'inflation_wide' AND column_name NOT IN ('source_file', 'row_no', 'region', 'geolocation', 'sex', 'year', 'month', 'industry', 'commodity_description')) AS INTEGER)
           AS data_columns,
       CASE WHEN (SELECT count(*) FROM information_schema.columns
                  WHERE table_name = 'inflation_wide' AND column_name NOT IN ('source_file', 'row_no', 'region', 'geolocation', 'sex', 'year', 'month', 'industry', 'commodity_description')) > 12
            THEN 'wide' ELSE 'long' END AS layout
FROM inflation_wide WHERE source_file IN (SELECT output_file FROM current_files)
