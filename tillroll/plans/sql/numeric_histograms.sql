WITH numbers AS {{raw_numbers}}, ranges AS (
    SELECT column_name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM numbers
    GROUP BY column_name
), filled AS (
    SELECT column_name, least(49, floor((x - lo) / (hi - lo) * 50))::INTEGER AS bin_no, count(*) AS n_rows
    FROM numbers JOIN ranges USING (column_name)
    GROUP BY ALL
)
SELECT column_name, bin_no, lo + bin_no * (hi - lo) / 50 AS bin_start, lo + (bin_no + 1) * (hi - lo) / 50 AS bin_end,
       coalesce(n_rows, 0) AS n_rows
FROM (SELECT *, unnest(range(50))::INTEGER AS bin_no FROM ranges) LEFT JOIN filled USING (column_name, bin_no)
