-- Published year-on-year output growth as a long quarterly series.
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
cur AS (
    SELECT * FROM gdp_growth_wide WHERE source_file IN (SELECT output_file FROM current_files)
),
keyed AS (
    SELECT lower(upper(trim(regexp_replace(regexp_replace(geolocation, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}.]*', ''), '[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')))) AS area, lower(upper(trim(regexp_replace(regexp_replace(industry, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}.]*', ''), '[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')))) AS industry, * EXCLUDE (source_file, geolocation, industry)
    FROM cur
),
repeated AS (SELECT area, industry FROM keyed GROUP BY area, industry HAVING count(*) > 1),
series_rows AS (
    SELECT * FROM keyed k
    WHERE NOT EXISTS (SELECT 1 FROM repeated r WHERE r.area = k.area AND r.industry = k.industry)
),
long AS (
    FROM series_rows UNPIVOT INCLUDE NULLS (cell FOR label IN (COLUMNS('^p[0-9]{4}_[0-9]{4}_q[1-4]$')))
)
SELECT area, industry,
       regexp_extract(label, '^p[0-9]{4}_([0-9]{4})_q([1-4])$', 1) || 'Q'
           || regexp_extract(label, '^p[0-9]{4}_([0-9]{4})_q([1-4])$', 2) AS quarter_id,
       CASE WHEN regexp_full_match(regexp_replace(cell, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(cell, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS growth
FROM long
