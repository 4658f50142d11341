-- Quarter-on-quarter growth of the output level, in percent.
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
lvl_keyed AS (
    SELECT lower(upper(trim(regexp_replace(regexp_replace(geolocation, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}.]*', ''), '[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')))) AS area, lower(upper(trim(regexp_replace(regexp_replace(industry, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}.]*', ''), '[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')))) AS industry,
           * EXCLUDE (source_file, geolocation, industry)
    FROM gdp_level_wide WHERE source_file IN (SELECT output_file FROM current_files)
),
lvl_repeated AS (SELECT area, industry FROM lvl_keyed GROUP BY area, industry HAVING count(*) > 1),
lvl_long AS (
    FROM (SELECT * FROM lvl_keyed k
          WHERE k.industry = 'gross domestic product'
            AND NOT EXISTS (SELECT 1 FROM lvl_repeated r WHERE r.area = k.area AND r.industry = k.industry))
    UNPIVOT INCLUDE NULLS (cell FOR label IN (COLUMNS('^p[0-9]{4}_q[1-4]$')))
),
y AS (
    SELECT area, CAST(substr(label, 2, 4) AS INTEGER) * 4 + CAST(substr(label, 8, 1) AS INTEGER) - 1 AS period,
           CASE WHEN regexp_full_match(regexp_replace(cell, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(cell, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS y
    FROM lvl_long
)
SELECT a.area, CAST(a.period // 4 AS VARCHAR) || 'Q' || CAST(a.period % 4 + 1 AS VARCHAR) AS quarter_id,
       CASE WHEN b.y <> 0 THEN (a.y / b.y - 1) * 100 END AS growth_qoq
FROM y a LEFT JOIN y b ON b.area = a.area AND b.period = a.period - 1
