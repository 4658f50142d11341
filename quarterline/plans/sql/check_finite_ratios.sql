-- Ratio indicators whose earlier value is zero.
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
),
cells AS (
    SELECT area, commodity, make_date(CAST(substr(label, 2, 4) AS INTEGER), CASE regexp_extract(label, '_([a-z]{3})$', 1) WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END, 1) AS month_start, CASE WHEN regexp_full_match(regexp_replace(cell, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(cell, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS cpi, 'history' AS leg
    FROM (
        FROM (SELECT lower(upper(trim(regexp_replace(regexp_replace(geolocation, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}.]*', ''), '[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')))) AS area, lower(upper(trim(regexp_replace(regexp_replace(commodity_description, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}.]*', ''), '[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')))) AS commodity,
                     COLUMNS('^p[0-9]{4}_(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)$')
              FROM cpi_history_wide WHERE source_file IN (SELECT output_file FROM current_files))
        UNPIVOT INCLUDE NULLS (cell FOR label IN (COLUMNS('^p[0-9]{4}_(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)$')))
    )
    UNION ALL
    SELECT area, commodity, make_date(CAST(substr(label, 2, 4) AS INTEGER), CASE regexp_extract(label, '_([a-z]{3})$', 1) WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END, 1) AS month_start, CASE WHEN regexp_full_match(regexp_replace(cell, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(cell, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS cpi, 'current' AS leg
    FROM (
        FROM (SELECT lower(upper(trim(regexp_replace(regexp_replace(geolocation, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}.]*', ''), '[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')))) AS area, lower(upper(trim(regexp_replace(regexp_replace(commodity_description, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}.]*', ''), '[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')))) AS commodity,
                     COLUMNS('^p[0-9]{4}_(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)$')
              FROM cpi_current_wide WHERE source_file IN (SELECT output_file FROM current_files))
        UNPIVOT INCLUDE NULLS (cell FOR label IN (COLUMNS('^p[0-9]{4}_(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)$')))
    )
),
present AS (SELECT * FROM cells WHERE cpi IS NOT NULL),
overlapping AS (
    SELECT DISTINCT area, commodity FROM present
    GROUP BY area, commodity, month_start HAVING count(*) > 1
),
stitched AS (
    SELECT p.* FROM present p
    WHERE NOT EXISTS (SELECT 1 FROM overlapping o WHERE o.area = p.area AND o.commodity = p.commodity)
),
q AS (
    SELECT area, commodity, year(month_start) * 4 + (month(month_start) - 1) // 3 AS period,
           count(cpi) AS months_present,
           max(CASE WHEN (month(month_start) - 1) % 3 = 0 THEN cpi END) AS m1,
           max(CASE WHEN (month(month_start) - 1) % 3 = 1 THEN cpi END) AS m2,
           max(CASE WHEN (month(month_start) - 1) % 3 = 2 THEN cpi END) AS m3
    FROM stitched GROUP BY 1, 2, 3
),
c AS (
    SELECT area, commodity, period, CASE WHEN months_present = 3 THEN (m1 + m2 + m3) / 3 END AS c
    FROM q
),
infl AS (
    SELECT a.area, a.commodity, a.period,
           CASE WHEN b.c <> 0 THEN (a.c / b.c - 1) * 100 END AS inflation
    FROM c a LEFT JOIN c b ON b.area = a.area AND b.commodity = a.commodity AND b.period = a.period - 4
)
SELECT 'gdp_growth_qoq' AS indicator_code, a.area, CAST(NULL AS VARCHAR) AS commodity,
       CAST(a.period // 4 AS VARCHAR) || 'Q' || CAST(a.period % 4 + 1 AS VARCHAR) AS quarter_id
FROM y a JOIN y b ON b.area = a.area AND b.period = a.period - 1
WHERE a.y IS NOT NULL AND b.y = 0
UNION ALL
SELECT 'inflation_yoy', a.area, a.commodity, CAST(a.period // 4 AS VARCHAR) || 'Q' || CAST(a.period % 4 + 1 AS VARCHAR)
FROM c a JOIN c b ON b.area = a.area AND b.commodity = a.commodity AND b.period = a.period - 4
WHERE a.c IS NOT NULL AND b.c = 0
