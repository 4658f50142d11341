-- Current files of every pull spec: landed on the spec's latest UTC day.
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
SELECT r.name, r.output_file, r.chunk, r.chunks_total, r.pull_day,
       c.landed_chunks = r.chunks_total AS complete
FROM ranked r JOIN chunks c ON r.name = c.name
WHERE r.rn = 1
