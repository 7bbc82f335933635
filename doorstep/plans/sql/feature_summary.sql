-- Moments of the price and of each numeric feature. One row of nulls keeps a feature without values.
-- uses: feature_table
SELECT
    feature, avg(amount) AS mean_value, stddev_samp(amount) AS std_dev,
    min(amount) AS min_value, max(amount) AS max_value,
    CASE WHEN min(amount) < max(amount) AND min(asked) < max(asked) THEN corr(amount, asked) END AS price_corr
FROM (SELECT *, price AS asked FROM feature_table UNION ALL BY NAME SELECT NULL AS asked)
UNPIVOT INCLUDE NULLS (amount FOR feature IN (
    price, postal_code, bedrooms, area, fireplace, frontages, garden, garden_surface, terrace,
    terrace_surface, furnished, swimmingpool, id, cadastral_income, plot_surface
))
GROUP BY feature
