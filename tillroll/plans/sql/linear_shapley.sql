WITH centred AS (
    SELECT row_id, avg(ln(1 + total_profit)) OVER () AS base_value, ln(1 + total_profit) - base_value AS y,
           sales_price - avg(sales_price) OVER () AS p, quantity - avg(quantity) OVER () AS q,
           discount - avg(discount) OVER () AS d
    FROM order_lines
    WHERE total_profit > 1 AND discount IS NOT NULL
), moments AS (
    SELECT *, sum(p * p) OVER () AS pp, sum(p * q) OVER () AS pq, sum(p * d) OVER () AS pd, sum(q * q) OVER () AS qq,
           sum(q * d) OVER () AS qd, sum(d * d) OVER () AS dd, sum(p * y) OVER () AS py, sum(q * y) OVER () AS qy,
           sum(d * y) OVER () AS dy
    FROM centred
)
-- The normal equations, solved by Cramer's rule.
SELECT row_id, base_value,
       p * (py * (qq * dd - qd * qd) - pq * (qy * dd - qd * dy) + pd * (qy * qd - qq * dy)) / det AS c_sales_price,
       q * (pp * (qy * dd - qd * dy) - py * (pq * dd - qd * pd) + pd * (pq * dy - qy * pd)) / det AS c_quantity,
       d * (pp * (qq * dy - qy * qd) - pq * (pq * dy - qy * pd) + py * (pq * qd - qq * pd)) / det AS c_discount,
       base_value + c_sales_price + c_quantity + c_discount AS log_forecast
FROM (SELECT *, pp * (qq * dd - qd * qd) - pq * (pq * dd - qd * pd) + pd * (pq * qd - qq * pd) AS det FROM moments)
