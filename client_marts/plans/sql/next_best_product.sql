-- The three products that clients with one of a client's products most often have besides.
WITH h AS (SELECT DISTINCT client_id, product_id FROM client_revenue
           WHERE reporting_date = (SELECT MAX(reporting_date) FROM client_revenue)
             AND client_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id AS q, COUNT(*) AS holders FROM h GROUP BY 1),
b AS (SELECT x.product_id AS q, y.product_id AS p, COUNT(*) AS both_held
      FROM h x JOIN h y ON x.client_id = y.client_id AND x.product_id <> y.product_id GROUP BY 1, 2),
c AS (SELECT h.client_id, b.p, MAX(b.both_held / n.holders) AS confidence
      FROM h JOIN b ON b.q = h.product_id JOIN n ON n.q = b.q
      WHERE NOT EXISTS (SELECT 1 FROM h own WHERE own.client_id = h.client_id AND own.product_id = b.p) GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY client_id ORDER BY confidence DESC, p) AS k FROM c)
SELECT client_id, CAST(k AS INTEGER) AS product_rank, p AS product_id, confidence FROM r WHERE k <= 3
