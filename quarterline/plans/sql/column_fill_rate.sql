-- Share of current price rows with a value in each period column.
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
cur AS (SELECT * FROM cpi_current_wide WHERE source_file IN (SELECT output_file FROM current_files)),
long AS (
    FROM (SELECT row_number() OVER () AS rid, COLUMNS('^p[0-9]{4}_(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec|ave)$') FROM cur)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^p[0-9]{4}_(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec|ave)$')))
),
total AS (SELECT count(*) AS n FROM cur)
SELECT column_name, CAST(count(CASE WHEN regexp_full_match(regexp_replace(cell, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(cell, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS BIGINT) AS present, CAST(t.n AS BIGINT) AS rows,
       count(CASE WHEN regexp_full_match(regexp_replace(cell, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(cell, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) / t.n AS share
FROM long, total t GROUP BY column_name, t.n
