-- Computed against published headline inflation per area, with pass or fail.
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
),
pub_keyed AS (
    SELECT lower(upper(trim(regexp_replace(regexp_replace(geolocation, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}.]*', ''), '[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')))) AS area, lower(upper(trim(regexp_replace(regexp_replace(commodity_description, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}.]*', ''), '[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')))) AS commodity,
           * EXCLUDE (source_file, geolocation, commodity_description)
    FROM inflation_wide WHERE source_file IN (SELECT output_file FROM current_files)
),
pub_repeated AS (SELECT area, commodity FROM pub_keyed GROUP BY area, commodity HAVING count(*) > 1),
pub_long AS (
    FROM (SELECT * FROM pub_keyed k
          WHERE k.commodity = '0 - all items'
            AND NOT EXISTS (SELECT 1 FROM pub_repeated r WHERE r.area = k.area AND r.commodity = k.commodity))
    UNPIVOT INCLUDE NULLS (cell FOR label IN (COLUMNS('^p[0-9]{4}_(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)$')))
),
pub_month AS (
    SELECT area, make_date(CAST(substr(label, 2, 4) AS INTEGER), CASE regexp_extract(label, '_([a-z]{3})$', 1) WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END, 1) AS month_start, CASE WHEN regexp_full_match(regexp_replace(cell, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(cell, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS v FROM pub_long
),
pub_q AS (
    SELECT area, year(month_start) * 4 + (month(month_start) - 1) // 3 AS period, count(v) AS k,
           max(CASE WHEN (month(month_start) - 1) % 3 = 0 THEN v END) AS m1,
           max(CASE WHEN (month(month_start) - 1) % 3 = 1 THEN v END) AS m2,
           max(CASE WHEN (month(month_start) - 1) % 3 = 2 THEN v END) AS m3
    FROM pub_month WHERE v IS NOT NULL GROUP BY 1, 2
),
published AS (
    SELECT area, period, CASE WHEN k = 3 THEN (m1 + m2 + m3) / 3 END AS published FROM pub_q
),
computed AS (
    SELECT area, period, inflation AS computed FROM infl WHERE commodity = '0 - all items'
),
gaps AS (
    SELECT c.area, c.period, c.computed - p.published AS gap
    FROM computed c JOIN published p ON p.area = c.area AND p.period = c.period
    WHERE c.computed IS NOT NULL AND p.published IS NOT NULL
),
series AS (
    SELECT area FROM computed WHERE computed IS NOT NULL
    UNION SELECT area FROM published WHERE published IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY area ORDER BY abs(gap) DESC, period) AS rn FROM gaps
),
stats AS (
    SELECT area, count(*) AS n, max(abs(gap)) AS max_abs_gap,
           max(CASE WHEN rn = 1 THEN period END) AS worst_period
    FROM ranked GROUP BY area
)
SELECT s.area, CAST(COALESCE(t.n, 0) AS BIGINT) AS n, t.max_abs_gap,
       CASE WHEN t.worst_period IS NOT NULL THEN CAST(t.worst_period // 4 AS VARCHAR) || 'Q' || CAST(t.worst_period % 4 + 1 AS VARCHAR) END AS worst_quarter,
       COALESCE(t.n > 0 AND t.max_abs_gap <= 0.10, false) AS passed
FROM series s LEFT JOIN stats t ON t.area = s.area
