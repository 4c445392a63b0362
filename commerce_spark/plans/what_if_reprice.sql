WITH a AS (SELECT count(*) AS n, count(price) AS np,
                  CAST(sum(price) * 10000 AS HUGEINT) AS b,
                  CAST(sum(round(price * 0.01, 2)) * 10000 AS HUGEINT) AS f
           FROM products WHERE active)
SELECT 'before' AS phase, n AS products,
       CAST(CASE WHEN np > 0 THEN sign(b) * ((2 * abs(b) + np) // (2 * np)) END / 10000 AS DECIMAL(14,4)) AS avg_price FROM a
UNION ALL
SELECT 'after', n, CAST(CASE WHEN np > 0 THEN sign(f) * ((2 * abs(f) + np) // (2 * np)) END / 10000 AS DECIMAL(14,4)) FROM a
