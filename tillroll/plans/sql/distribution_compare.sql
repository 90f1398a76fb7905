WITH cells AS {{compared_cells}}, ranges AS (
    SELECT column_name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM cells
    WHERE column_name IN ('sales_price', 'profit', 'discount')
    GROUP BY column_name
), binned AS (
    SELECT column_name, lo, hi, least(49, floor((x - lo) / (hi - lo) * 50))::BIGINT AS bin_no, is_real
    FROM cells JOIN ranges USING (column_name)
    UNION ALL
    SELECT column_name, lo, hi, unnest(range(50)), NULL FROM ranges
), counts AS (
    SELECT column_name, bucket, bin_start, count(*) FILTER (is_real) AS n_real, count(*) FILTER (NOT is_real) AS n_synthetic
    FROM (SELECT column_name, bin_no::VARCHAR AS bucket, lo + bin_no * (hi - lo) / 50 AS bin_start, is_real FROM binned
          UNION ALL
          SELECT column_name, t, NULL, is_real FROM cells WHERE column_name IN ('region', 'category'))
    GROUP BY ALL
)
SELECT *, n_real / nullif(sum(n_real) OVER (PARTITION BY column_name), 0) AS real_share,
       n_synthetic / nullif(sum(n_synthetic) OVER (PARTITION BY column_name), 0) AS synthetic_share
FROM counts
