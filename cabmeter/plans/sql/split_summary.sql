, keyed AS (SELECT pickup_date, PULocationID, count(*) AS n, any_value(_h) AS h FROM training GROUP BY ALL),
forms AS (
    SELECT 'signed' AS split_form, (h % 100) < 80 AS is_training, n FROM keyed
    UNION ALL
    SELECT 'pmod' AS split_form, (((h % 100) + 100) % 100) < 80 AS is_training, n FROM keyed
)
SELECT split_form, is_training, CAST(sum(n) AS BIGINT) AS rows, count(*) AS keys,
       sum(n) / (SELECT count(*) FROM training) AS row_share
FROM forms GROUP BY split_form, is_training
