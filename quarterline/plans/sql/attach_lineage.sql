-- Each area and indicator with the first current file of its source dataset.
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
file_chunk AS (SELECT output_file, min(chunk) AS chunk FROM latest GROUP BY output_file),
holders AS (
    SELECT DISTINCT lower(upper(trim(regexp_replace(regexp_replace(geolocation, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}.]*', ''), '[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')))) AS area, source_file, 'lfs_underemployment' AS source_dataset FROM survey_extract WHERE source_file IN (SELECT output_file FROM current_files) UNION ALL SELECT DISTINCT lower(upper(trim(regexp_replace(regexp_replace(geolocation, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}.]*', ''), '[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')))) AS area, source_file, 'qna_gdp_growth' AS source_dataset FROM gdp_growth_wide WHERE source_file IN (SELECT output_file FROM current_files) UNION ALL SELECT DISTINCT lower(upper(trim(regexp_replace(regexp_replace(geolocation, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}.]*', ''), '[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')))) AS area, source_file, 'qna_gdp_levels' AS source_dataset FROM gdp_level_wide WHERE source_file IN (SELECT output_file FROM current_files) UNION ALL SELECT DISTINCT lower(upper(trim(regexp_replace(regexp_replace(geolocation, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}.]*', ''), '[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')))) AS area, source_file, 'cpi_index_2018_2025' AS source_dataset FROM cpi_current_wide WHERE source_file IN (SELECT output_file FROM current_files)
),
first_file AS (
    SELECT h.*, row_number() OVER (PARTITION BY h.area, h.source_dataset
                                   ORDER BY COALESCE(c.chunk, 2147483647), h.source_file) AS rn
    FROM holders h LEFT JOIN file_chunk c ON c.output_file = h.source_file
),
catalogue AS (
    SELECT * FROM (VALUES ('underemployment_change_qoq', 'lfs_underemployment'), ('underemployment_rate', 'lfs_underemployment'), ('unemployment_rate', 'lfs_underemployment'), ('employment_rate', 'lfs_underemployment'), ('lfpr', 'lfs_underemployment'), ('underemployment_change_yoy', 'lfs_underemployment'), ('gdp_growth_yoy', 'qna_gdp_growth'), ('gdp_growth_yoy_accel', 'qna_gdp_growth'), ('gdp_level', 'qna_gdp_levels'), ('gdp_growth_qoq', 'qna_gdp_levels'), ('cpi_index', 'cpi_index_2018_2025'), ('inflation_yoy', 'cpi_index_2018_2025'), ('inflation_yoy_accel', 'cpi_index_2018_2025'), ('growth_employment_gap', 'qna_gdp_growth')) t(indicator_code, source_dataset)
)
SELECT r.area, k.indicator_code, r.source_file
FROM first_file r JOIN catalogue k ON k.source_dataset = r.source_dataset
WHERE r.rn = 1
