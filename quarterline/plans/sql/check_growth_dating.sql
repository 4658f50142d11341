-- Fit of published yearly growth to output levels, at its own date and a year off.
WITH published AS (
    SELECT area, industry, 4 * CAST(left(quarter_id, 4) AS INTEGER) + CAST(right(quarter_id, 1) AS INTEGER) AS q, growth FROM @gdp_growth_series
),
levels AS (
    SELECT area, industry, 4 * CAST(left(quarter_id, 4) AS INTEGER) + CAST(right(quarter_id, 1) AS INTEGER) AS q, level FROM @gdp_level_series
),
computed AS (
    SELECT a.area, a.industry, a.q, (a.level / b.level - 1) * 100 AS growth
    FROM levels a JOIN levels b ON a.area = b.area AND a.industry = b.industry AND b.q = a.q - 4
    WHERE b.level != 0
),
gaps AS (
    SELECT p.area, p.industry, abs(p.growth - o.growth) AS own, abs(p.growth - e.growth) AS earlier, abs(p.growth - l.growth) AS later
    FROM published p
    LEFT JOIN computed o ON o.area = p.area AND o.industry = p.industry AND o.q = p.q
    LEFT JOIN computed e ON e.area = p.area AND e.industry = p.industry AND e.q = p.q - 4
    LEFT JOIN computed l ON l.area = p.area AND l.industry = p.industry AND l.q = p.q + 4
    WHERE (p.area, p.industry) IN (SELECT (area, industry) FROM levels)
)
SELECT area, industry, count(own) AS n, avg(own) AS mean_gap, avg(earlier) AS earlier_gap, avg(later) AS later_gap,
       count(own) > 0 AND coalesce(avg(own) < avg(earlier), true) AND coalesce(avg(own) < avg(later), true) AS well_dated
FROM gaps GROUP BY area, industry
