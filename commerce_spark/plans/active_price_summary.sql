WITH a AS (SELECT count(*) AS n, count(price) AS np, CAST(sum(price) * 100 AS HUGEINT) AS c
           FROM products WHERE active)
SELECT n AS products,
       CAST(CASE WHEN np > 0 THEN sign(c) * ((2 * abs(c) + np) // (2 * np)) END / 100 AS DECIMAL(12,2)) AS avg_price
FROM a
