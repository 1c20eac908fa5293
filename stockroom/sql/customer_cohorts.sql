-- Cohort retention by first-purchase month.
WITH m AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS month FROM sales_lines
  WHERE customer_id IS NOT NULL AND customer_id <> '66ae4a2c-ba22-6fff-8000-e7bd734e4145' AND sale_date IS NOT NULL
), c AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY ALL),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT c.cohort_month, m.month AS activity_month,
  CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS months_since, sz.cohort_size, count(*) AS active
FROM m JOIN c USING (customer_id) JOIN sz USING (cohort_month) GROUP BY ALL
