-- Sales of every node of the category tree and all nodes below it.
WITH RECURSIVE covers(top, below) AS (
    SELECT DISTINCT name, name
    FROM (SELECT unnest([category_name, parent_name]) AS name FROM category_tree)
    WHERE name IS NOT NULL
    UNION
    SELECT top, category_name FROM covers JOIN category_tree ON parent_name = below
    WHERE category_name IS NOT NULL
)
SELECT top AS category_name, count(DISTINCT below) AS covered_nodes, count(order_id) AS items_sold,
       coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue
FROM covers LEFT JOIN sale_rows ON product_category_name = below
GROUP BY top
