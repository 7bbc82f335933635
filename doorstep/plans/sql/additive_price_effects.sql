-- Backfitting on the listings themselves: ten sweeps over four fields, one field per step.
-- uses: clean_listings
WITH RECURSIVE fit AS (
    SELECT
        0 AS step,
        [postal_code, coalesce(subtype, 'Unknown'), state_of_building, coalesce(type_of_sale, 'Unknown')]
            AS field_values,
        ln(price / area) - avg(ln(price / area)) OVER () AS y,
        [0, 0, 0, 0]::DOUBLE[] AS effects
    FROM clean_listings
    WHERE price > 0 AND area > 0
    UNION ALL
    SELECT step + 1, field_values, y, effects[:turn - 1] || [
        avg(y - list_sum(effects) + effects[turn]) OVER (PARTITION BY field_values[turn])
    ] || effects[turn + 1:]
    FROM (SELECT *, step % 4 + 1 AS turn FROM fit WHERE step < 40)
)
SELECT field_name, field_value, count(*) AS row_count, exp(max(effect)) AS factor
FROM (
    SELECT
        unnest(['postal_code', 'subtype', 'state_of_building', 'type_of_sale']) AS field_name,
        unnest(field_values) AS field_value,
        unnest(effects) AS effect
    FROM fit
    WHERE step = 40
)
GROUP BY field_name, field_value
