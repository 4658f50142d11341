-- Landed data files with parts of their names, row counts and manifest listing.
WITH files AS (
    SELECT source_file, sum(n) AS data_rows FROM (
        SELECT source_file, count(*) AS n FROM survey_extract GROUP BY source_file UNION ALL SELECT source_file, count(*) AS n FROM gdp_growth_wide GROUP BY source_file UNION ALL SELECT source_file, count(*) AS n FROM gdp_level_wide GROUP BY source_file UNION ALL SELECT source_file, count(*) AS n FROM cpi_current_wide GROUP BY source_file UNION ALL SELECT source_file, count(*) AS n FROM cpi_history_wide GROUP BY source_file UNION ALL SELECT source_file, count(*) AS n FROM inflation_wide GROUP BY source_file
    ) GROUP BY source_file
)
SELECT source_file,
       regexp_extract(source_file, '^([^_]+)_([^_]+)_(.+)_a([0-9]+)_([^_]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})(_part([0-9]+))?\.csv$', 3) AS dataset,
       regexp_extract(source_file, '^([^_]+)_([^_]+)_(.+)_a([0-9]+)_([^_]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})(_part([0-9]+))?\.csv$', 5) || '.px' AS table_id,
       CAST(regexp_extract(source_file, '^([^_]+)_([^_]+)_(.+)_a([0-9]+)_([^_]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})(_part([0-9]+))?\.csv$', 6) AS DATE) AS pull_date,
       CAST(COALESCE(NULLIF(regexp_extract(source_file, '^([^_]+)_([^_]+)_(.+)_a([0-9]+)_([^_]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})(_part([0-9]+))?\.csv$', 8), ''), '1') AS INTEGER) AS part,
       CAST(data_rows AS BIGINT) AS data_rows,
       EXISTS (SELECT 1 FROM pull_log p WHERE p.http_status = 200 AND p.output_file = f.source_file)
           AS listed
FROM files f
