-- First and last year with an underemployment observation per survey series.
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
    SELECT lower(upper(trim(regexp_replace(regexp_replace(geolocation, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}.]*', ''), '[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')))) AS area, sex,
           CASE WHEN CASE WHEN regexp_full_match(regexp_replace(underemployment_rate, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(underemployment_rate, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NOT NULL THEN CASE WHEN regexp_full_match(trim(year), '[0-9]{1,9}') THEN CAST(trim(year) AS INTEGER) END END AS obs_year
    FROM survey_extract
    WHERE source_file IN (SELECT output_file FROM current_files)
)
SELECT area, sex, CAST(min(obs_year) AS INTEGER) AS first_year,
       CAST(max(obs_year) AS INTEGER) AS last_year,
       CAST(count(DISTINCT obs_year) AS BIGINT) AS years
FROM cur GROUP BY area, sex
