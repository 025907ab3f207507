-- The items that all four change feeds together add, remove or change.
WITH sides AS (
    SELECT f.*, customer_unique_id, customer_state, category_english, seller_state, -1 AS side
    FROM fact_attributes f JOIN fact_rows USING (order_id, order_item_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (customer_zip_code_prefix, customer_city), 1 AS side
    FROM updated_items
    JOIN updated_order_values USING (order_id)
    JOIN updated_customers USING (customer_id)
), texts AS (
    SELECT order_id, order_item_id, COLUMNS(* EXCLUDE (order_id, order_item_id, side))::VARCHAR
    FROM sides
), unpaired AS (
    SELECT DISTINCT order_id, order_item_id, name
    FROM texts UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE (order_id, order_item_id))))
    GROUP BY order_id, order_item_id, name, text
    HAVING count(*) = 1
), differing AS (
    SELECT order_id, order_item_id, string_agg(name, ',' ORDER BY name) AS names
    FROM unpaired
    GROUP BY ALL
)
SELECT order_id, order_item_id,
       CASE sum(side) WHEN 1 THEN 'added' WHEN -1 THEN 'removed' ELSE 'changed' END AS change_type,
       if(sum(side) = 0, names, NULL) AS changed_columns,
       coalesce(sum(side * price) FILTER (order_status NOT IN ('canceled', 'unavailable')), 0)
           ::DECIMAL(20, 2) AS revenue_change
FROM sides JOIN differing USING (order_id, order_item_id)
GROUP BY order_id, order_item_id, names
