-- Encodings over the rows of all other folds.
-- uses: clean_category_values
WITH encodings AS (
    SELECT record_id, fold, field_name,
        (coalesce(sum(price) OVER same_value, 0) + avg(price) OVER any_value)
            / (count(*) OVER same_value + 1) AS encoded
    FROM (SELECT *, ((record_id % 5 + 5) % 5)::INT AS fold FROM clean_category_values)
    WINDOW
        same_value AS (PARTITION BY field_name, field_value ORDER BY fold
                       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP),
        any_value AS (PARTITION BY field_name ORDER BY fold
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP)
)
SELECT
    record_id,
    fold,
    max(encoded) FILTER (field_name = 'type') AS type_enc,
    max(encoded) FILTER (field_name = 'subtype') AS subtype_enc,
    max(encoded) FILTER (field_name = 'kitchen') AS kitchen_enc,
    max(encoded) FILTER (field_name = 'type_of_sale') AS type_of_sale_enc,
    max(encoded) FILTER (field_name = 'state_of_building') AS state_of_building_enc
FROM encodings
GROUP BY record_id, fold
