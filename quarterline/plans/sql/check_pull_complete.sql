-- Pull specs whose latest pull lacks chunks or whose current files hold no rows.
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
),
today AS (
    SELECT l.* , d.pull_day
    FROM landed l JOIN pull_day d ON l.name = d.name AND l.day = d.pull_day
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY name, output_file
                                 ORDER BY retrieved_at_utc DESC, chunk DESC, chunks_total DESC) AS rn
    FROM today
),
chunks AS (SELECT name, count(DISTINCT chunk) AS landed_chunks FROM today GROUP BY name)
, latest AS (SELECT r.name, r.output_file, r.chunk, r.chunks_total, r.pull_day,
       c.landed_chunks = r.chunks_total AS complete
FROM ranked r JOIN chunks c ON r.name = c.name
WHERE r.rn = 1),
present AS (
    SELECT DISTINCT 'lfs' AS prefix, source_file FROM survey_extract UNION ALL SELECT DISTINCT 'qna_gdp_growth' AS prefix, source_file FROM gdp_growth_wide UNION ALL SELECT DISTINCT 'qna_gdp_levels' AS prefix, source_file FROM gdp_level_wide UNION ALL SELECT DISTINCT 'cpi_index_2018' AS prefix, source_file FROM cpi_current_wide UNION ALL SELECT DISTINCT 'cpi_index_backcast' AS prefix, source_file FROM cpi_history_wide UNION ALL SELECT DISTINCT 'cpi_yoy' AS prefix, source_file FROM inflation_wide
),
named AS (
    SELECT DISTINCT name, output_file,
           CASE WHEN starts_with(name, 'lfs') THEN 'lfs' WHEN starts_with(name, 'qna_gdp_growth') THEN 'qna_gdp_growth' WHEN starts_with(name, 'qna_gdp_levels') THEN 'qna_gdp_levels' WHEN starts_with(name, 'cpi_index_2018') THEN 'cpi_index_2018' WHEN starts_with(name, 'cpi_index_backcast') THEN 'cpi_index_backcast' WHEN starts_with(name, 'cpi_yoy') THEN 'cpi_yoy' END AS prefix
    FROM latest
)
SELECT DISTINCT name, CAST(NULL AS VARCHAR) AS output_file, 'chunks' AS reason FROM latest WHERE NOT complete
UNION ALL
SELECT name, output_file, 'file' FROM named n
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.prefix IS NOT DISTINCT FROM n.prefix
                                           AND p.source_file = n.output_file)
