-- Distinct area and commodity labels with their normalised and undecorated forms.
WITH raw AS (
    SELECT geolocation AS label FROM cpi_current_wide
    UNION SELECT commodity_description FROM cpi_current_wide
    UNION SELECT geolocation FROM survey_extract
),
forms AS (SELECT label, lower(upper(trim(regexp_replace(label, '[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')))) AS norm, lower(upper(trim(regexp_replace(regexp_replace(label, '^[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}.]*([0-9][0-9.]*[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*-[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*)?', ''), '[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')))) AS loose FROM raw WHERE label IS NOT NULL)
SELECT label, norm, loose, CAST(count(*) OVER (PARTITION BY loose) AS BIGINT) AS variants
FROM forms
