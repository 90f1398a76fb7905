WITH lines AS (
    SELECT category, if(total_sales > 0, total_profit / total_sales, 0) AS margin FROM order_lines
), boxes AS (
    SELECT category, quantile_cont(margin, 0.25) AS q1, quantile_cont(margin, 0.5) AS q2, quantile_cont(margin, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM lines
    GROUP BY category
)
SELECT category, count(*) AS n_lines, q1, q2, q3,
       least(q1, min(margin) FILTER (margin >= lower_fence)) AS whisker_low,
       greatest(q3, max(margin) FILTER (margin <= upper_fence)) AS whisker_high,
       count(*) FILTER (margin < lower_fence) AS n_low_outliers,
       count(*) FILTER (margin > upper_fence) AS n_high_outliers
FROM lines JOIN boxes USING (category)
GROUP BY category, q1, q2, q3
