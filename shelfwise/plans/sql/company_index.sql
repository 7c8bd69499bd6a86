-- Employer names of active customers coded by customer count descending, ties by name; null last.
WITH a AS (SELECT DISTINCT cust_id, company FROM customs WHERE active IS NOT NULL AND active <> 0),
c AS (SELECT company, count(*) AS n FROM a GROUP BY company),
named AS (
  SELECT company, n, CAST(row_number() OVER (ORDER BY n DESC, company ASC) - 1 AS INTEGER) AS compId
  FROM c WHERE company IS NOT NULL
)
SELECT company, n, compId FROM named
UNION ALL
SELECT company, n, CAST((SELECT count(*) FROM named) AS INTEGER) AS compId FROM c WHERE company IS NULL
