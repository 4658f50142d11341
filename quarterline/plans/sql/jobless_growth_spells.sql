-- Unbroken runs of quarters in which output grew while underemployment rose.
WITH gap AS (
    SELECT *, 4 * CAST(left(quarter_id, 4) AS INTEGER) + CAST(right(quarter_id, 1) AS INTEGER) AS q FROM @growth_employment_gap
),
jobless AS (
    SELECT *, q - row_number() OVER (PARTITION BY area ORDER BY q) AS run
    FROM gap WHERE gdp_growth_yoy > 0 AND underemployment_change_yoy > 0
),
last_known AS (SELECT area, max(q) AS q FROM gap WHERE gap IS NOT NULL GROUP BY area)
SELECT j.area, min(quarter_id) AS first_quarter, max(quarter_id) AS last_quarter, count(*) AS quarters, avg(gap) AS mean_gap,
       first(quarter_id ORDER BY gap DESC, j.q) AS peak_quarter, max(j.q) = max(k.q) AS ongoing
FROM jobless j JOIN last_known k USING (area)
GROUP BY j.area, run
