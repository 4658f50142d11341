-- Monthly price index, back-cast and current legs joined without rebasing.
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
)
SELECT p.area, p.commodity, p.month_start, p.cpi, p.leg
FROM present p
WHERE NOT EXISTS (SELECT 1 FROM overlapping o WHERE o.area = p.area AND o.commodity = p.commodity)
