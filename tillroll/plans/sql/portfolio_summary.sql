SELECT quadrant, count(*) AS quadrant_size FROM {{product_portfolio}} GROUP BY quadrant
