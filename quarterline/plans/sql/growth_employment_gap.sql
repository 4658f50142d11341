-- Published output growth plus the year-on-year change in underemployment.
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
growth_repeated AS (SELECT area, industry FROM keyed GROUP BY area, industry HAVING count(*) > 1),
series_rows AS (
    SELECT * FROM keyed k
    WHERE NOT EXISTS (SELECT 1 FROM growth_repeated r WHERE r.area = k.area AND r.industry = k.industry)
),
long AS (
    FROM series_rows UNPIVOT INCLUDE NULLS (cell FOR label IN (COLUMNS('^p[0-9]{4}_[0-9]{4}_q[1-4]$')))
),
growth AS (
    SELECT area, industry,
           CAST(regexp_extract(label, '^p[0-9]{4}_([0-9]{4})_q([1-4])$', 1) AS INTEGER) * 4
             + CAST(regexp_extract(label, '^p[0-9]{4}_([0-9]{4})_q([1-4])$', 2) AS INTEGER) - 1 AS period,
           CASE WHEN regexp_full_match(regexp_replace(cell, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(cell, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS growth
    FROM long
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
u AS (SELECT area, period, underemployment_rate AS u FROM quarters WHERE sex = 'Both sexes'),
chg AS (
    SELECT a.area, a.period, a.u, a.u - b.u AS change_qoq, a.u - c.u AS change_yoy
    FROM u a
    LEFT JOIN u b ON b.area = a.area AND b.period = a.period - 1
    LEFT JOIN u c ON c.area = a.area AND c.period = a.period - 4
),
g AS (SELECT area, period, growth AS g FROM growth WHERE industry = 'gross domestic product'),
areas AS (SELECT DISTINCT area FROM g INTERSECT SELECT DISTINCT area FROM chg),
grid AS (SELECT area, CAST(p AS INTEGER) AS period FROM areas, range(8021, 8104) t(p))
SELECT x.area, CAST(x.period // 4 AS VARCHAR) || 'Q' || CAST(x.period % 4 + 1 AS VARCHAR) AS quarter_id, g.g AS gdp_growth_yoy,
       c.change_yoy AS underemployment_change_yoy, g.g + c.change_yoy AS gap
FROM grid x
LEFT JOIN g ON g.area = x.area AND g.period = x.period
LEFT JOIN chg c ON c.area = x.area AND c.period = x.period
