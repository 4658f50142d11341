-- One manifest row per (name, chunk, UTC day): the latest record, greatest digest on a tie.
WITH recs AS (
    SELECT DISTINCT name, chunk,
           DATE '1970-01-01' + CAST(floor(epoch(retrieved_at_utc) / 86400) AS INTEGER) AS day,
           retrieved_at_utc, http_status, output_file, sha256, bytes
    FROM pull_log
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY name, chunk, day
        ORDER BY retrieved_at_utc DESC, sha256 DESC NULLS LAST, http_status DESC NULLS LAST,
                 output_file DESC NULLS LAST, bytes DESC NULLS LAST) AS rn
    FROM recs
)
SELECT name, chunk, day, retrieved_at_utc, http_status, output_file, sha256, CAST(bytes AS BIGINT) AS bytes
FROM ranked WHERE rn = 1
