WITH counts AS (
    SELECT column_name, x, t, count(*) FILTER (is_real) AS r, count(*) FILTER (NOT is_real) AS s
    FROM {{compared_cells}}
    GROUP BY ALL
), gaps AS (
    SELECT *, abs(r / sum(r) OVER whole - s / sum(s) OVER whole) AS share_gap,
           abs(sum(r) OVER so_far / sum(r) OVER whole - sum(s) OVER so_far / sum(s) OVER whole) AS running_gap
    FROM counts
    WINDOW whole AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY x)
)
SELECT column_name, if(count(x) > 0, 'ks_complement', 'tv_complement') AS metric,
       sum(r)::BIGINT AS n_real, sum(s)::BIGINT AS n_synthetic,
       1 - if(count(x) > 0, max(running_gap), sum(share_gap) / 2) AS score
FROM gaps
GROUP BY column_name
