-- Observed range and values outside the plausibility bounds, per indicator.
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
typed AS (
    SELECT source_file, row_no, lower(upper(trim(regexp_replace(regexp_replace(geolocation, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}.]*', ''), '[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')))) AS area, sex,
           CASE WHEN regexp_full_match(trim(year), '[0-9]{1,9}') THEN CAST(trim(year) AS INTEGER) END AS year, CASE month WHEN 'January' THEN 1 WHEN 'February' THEN 2 WHEN 'March' THEN 3 WHEN 'April' THEN 4 WHEN 'May' THEN 5 WHEN 'June' THEN 6 WHEN 'July' THEN 7 WHEN 'August' THEN 8 WHEN 'September' THEN 9 WHEN 'October' THEN 10 WHEN 'November' THEN 11 WHEN 'December' THEN 12 END AS month,
           CASE WHEN regexp_full_match(regexp_replace(lfpr, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(lfpr, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS lfpr, CASE WHEN regexp_full_match(regexp_replace(employment_rate, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(employment_rate, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS employment_rate, CASE WHEN regexp_full_match(regexp_replace(unemployment_rate, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(unemployment_rate, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS unemployment_rate, CASE WHEN regexp_full_match(regexp_replace(underemployment_rate, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(underemployment_rate, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS underemployment_rate
    FROM survey_extract
    WHERE source_file IN (SELECT output_file FROM current_files)
      AND month IN ('January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October', 'November', 'December')
),
repeated AS (
    SELECT DISTINCT area, sex FROM typed GROUP BY area, sex, year, month HAVING count(*) > 1
),
quarters AS (
    SELECT t.area, t.sex, CAST(t.year * 4 + (t.month - 1) // 3 AS INTEGER) AS period,
           t.lfpr, t.employment_rate, t.unemployment_rate, t.underemployment_rate
    FROM typed t
    WHERE t.month IN (1, 4, 7, 10) AND t.year IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM repeated r WHERE r.area = t.area AND r.sex = t.sex)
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
vals AS (
    SELECT 'lfpr' AS indicator_code, lfpr AS value FROM quarters WHERE sex = 'Both sexes' UNION ALL SELECT 'employment_rate' AS indicator_code, employment_rate AS value FROM quarters WHERE sex = 'Both sexes' UNION ALL SELECT 'unemployment_rate' AS indicator_code, unemployment_rate AS value FROM quarters WHERE sex = 'Both sexes' UNION ALL SELECT 'underemployment_rate' AS indicator_code, underemployment_rate AS value FROM quarters WHERE sex = 'Both sexes'
    UNION ALL SELECT 'inflation_yoy', inflation FROM infl WHERE commodity = '0 - all items'
),
bounds AS (
    SELECT * FROM (VALUES ('underemployment_rate', 5.0, 40.0), ('unemployment_rate', 0.0, 25.0),
                          ('employment_rate', 60.0, 100.0), ('lfpr', 50.0, 80.0),
                          ('inflation_yoy', -5.0, 25.0)) t(indicator_code, lo, hi)
),
stats AS (
    SELECT v.indicator_code, min(v.value) AS observed_min, max(v.value) AS observed_max,
           count(*) FILTER (WHERE v.value < b.lo OR v.value > b.hi) AS outside
    FROM vals v JOIN bounds b ON b.indicator_code = v.indicator_code
    WHERE v.value IS NOT NULL GROUP BY v.indicator_code
)
SELECT b.indicator_code, CAST(b.lo AS DOUBLE) AS lo, CAST(b.hi AS DOUBLE) AS hi,
       s.observed_min, s.observed_max, CAST(COALESCE(s.outside, 0) AS BIGINT) AS outside,
       COALESCE(s.outside, 0) = 0 AS passed
FROM bounds b LEFT JOIN stats s ON s.indicator_code = b.indicator_code
