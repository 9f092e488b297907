"""Independent DuckDB reference queries that define the expected output of each product query."""

PRODUCT_FIELDS_EXPORT = """
    WITH listed AS (
        SELECT feed_id, json_extract(if(json_valid(body), body, '{}'), '$.products[*]') AS products
        FROM product_feeds
    ),
    products AS (
        SELECT feed_id, generate_subscripts(products, 1) - 1 AS position,
               unnest(products) AS product
        FROM listed
    ),
    kept AS (
        SELECT feed_id, position,
               if(json_exists(product, '$.brand'), product ->> '$.brand', 'N/A') AS brand,
               if(json_exists(product, '$.price'), product ->> '$.price', 'N/A') AS text,
               coalesce(json_type(product, '$.price'), 'VARCHAR') AS kind,
               kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   OR regexp_full_match(text, '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') AS is_number
        FROM products WHERE json_type(product) = 'OBJECT'
    )
    SELECT feed_id, position::INT AS product_index, brand,
           if(is_number, try_cast(text AS DOUBLE), NULL) AS price,
           if(kind = 'VARCHAR' AND NOT is_number, text, NULL) AS price_text
    FROM kept"""

AVG_PRICE_BY_BRAND = f"""
    WITH totals AS (
        SELECT brand, sum((price::DECIMAL(30, 6) * 1000000)::HUGEINT) AS millionths,
               nullif(count(price), 0) * 10000 AS divisor
        FROM ({PRODUCT_FIELDS_EXPORT}) GROUP BY brand
    )
    SELECT brand,
           sign(millionths) * ((2 * abs(millionths) + divisor) // (2 * divisor)) / 100 AS avg_price
    FROM totals ORDER BY avg_price DESC NULLS LAST"""
