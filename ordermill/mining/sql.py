"""Brute-force DuckDB reference queries, used by the tests to verify the data mining jobs."""

from string import ascii_lowercase, ascii_uppercase

_BASKETS = """
baskets AS MATERIALIZED (
    SELECT DISTINCT order_id, products_id FROM shop_order_items
    WHERE order_id IS NOT NULL AND products_id IS NOT NULL
),
links AS MATERIALIZED (
    SELECT x.products_id AS a, y.products_id AS b, count(*) AS shared
    FROM baskets x JOIN baskets y USING (order_id) GROUP BY ALL
)"""

_ALL_BASKETS = "(SELECT count(DISTINCT order_id) FROM baskets)"

PRODUCT_PAIR_AFFINITY = f"""
WITH {_BASKETS}
SELECT a AS product_a, b AS product_b, shared AS baskets_both,
    (SELECT count(*) FROM baskets WHERE products_id = a) AS baskets_a,
    (SELECT count(*) FROM baskets WHERE products_id = b) AS baskets_b,
    shared / x.total AS confidence_a_to_b, shared / y.total AS confidence_b_to_a,
    shared * {_ALL_BASKETS} / (x.total * y.total) AS lift
FROM links
JOIN (SELECT a, shared AS total FROM links WHERE a = b) x USING (a)
JOIN (SELECT b, shared AS total FROM links WHERE a = b) y USING (b)
WHERE a < b AND shared >= 3
"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE {_BASKETS},
contained AS (
    SELECT order_id, [products_id] AS products FROM baskets
    UNION ALL
    SELECT order_id, list_append(products, products_id)
    FROM contained JOIN baskets USING (order_id)
    WHERE products_id > products[-1] AND len(products) < 4
    QUALIFY count(*) OVER (PARTITION BY products, products_id) >= 10
)
SELECT products, len(products)::INTEGER AS set_size, count(*) AS basket_count,
    count(*) / {_ALL_BASKETS} AS support
FROM contained WHERE len(products) > 1 GROUP BY products
"""

PRODUCT_CENTRALITY = f"""
WITH RECURSIVE {_BASKETS},
flows AS MATERIALIZED (
    SELECT a, b, shared / sum(shared) OVER (PARTITION BY a) AS part, count(DISTINCT a) OVER () AS n
    FROM links WHERE a <> b
),
ranks AS (
    SELECT 0 AS iteration, a, count(*) AS neighbours, 1 / any_value(n) AS score
    FROM flows GROUP BY a
    UNION ALL
    SELECT iteration + 1, b, count(*), 0.15 / any_value(n) + 0.85 * sum(score * part)
    FROM ranks JOIN flows USING (a) WHERE iteration < 20 GROUP BY iteration, b
)
SELECT a AS products_id, neighbours, score FROM ranks WHERE iteration = 20
"""

SIMILAR_CUSTOMERS = """
WITH bought AS MATERIALIZED (
    SELECT customer_id, products_id, count(*) OVER (PARTITION BY customer_id) AS products
    FROM shop_order_items
    JOIN shop_products USING (products_id)
    JOIN shop_orders USING (order_id)
    JOIN shop_customers USING (customer_id)
    GROUP BY customer_id, products_id QUALIFY products >= 7
)
SELECT x.customer_id AS customer_a, y.customer_id AS customer_b, count(*) AS shared_products,
    shared_products / (x.products + y.products - shared_products) AS similarity
FROM bought x JOIN bought y USING (products_id)
WHERE x.customer_id < y.customer_id
GROUP BY x.customer_id, y.customer_id, x.products, y.products HAVING similarity >= 0.3
"""

CUSTOMER_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE
traits AS MATERIALIZED (
    FROM (
        SELECT customer_id, unnest([
            [translate(trim(email, ' '), '{ascii_uppercase}', '{ascii_lowercase}')], [name, city]
        ]) AS trait
        FROM shop_customers
    )
    WHERE trait[1] <> '' AND trait[-1] <> '' QUALIFY count(*) OVER (PARTITION BY trait) <= 50
),
reached AS (
    SELECT customer_id, customer_id AS other FROM shop_customers
    UNION
    SELECT reached.customer_id, y.customer_id
    FROM reached JOIN traits x ON x.customer_id = other JOIN traits y USING (trait)
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
"""
