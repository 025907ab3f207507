-- Families of linked products: each id spreads to all larger ids that it can reach.
WITH RECURSIVE arcs AS (
    SELECT unnest([product_a, product_b]) AS source, unnest([product_b, product_a]) AS target
    FROM products_bought_together
), reached(product_id, origin) AS (
    SELECT DISTINCT product_id, product_id FROM sale_rows
    UNION
    SELECT target, origin FROM reached JOIN arcs ON source = product_id WHERE origin < target
)
SELECT product_id, min(origin) AS family_id, count(*) OVER (PARTITION BY family_id) AS family_size
FROM reached
GROUP BY product_id
