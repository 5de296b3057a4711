WITH active AS (
    SELECT *, min(sale_week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM (SELECT DISTINCT customer_id, CAST(date_trunc('week', record_time) AS DATE) AS sale_week FROM purchases)
), sizes AS (
    SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM active GROUP BY cohort_week
)
SELECT cohort_week, CAST((sale_week - cohort_week) // 7 AS INTEGER) AS weeks_since, count(*) AS buyers, cohort_size,
       count(*) / cohort_size AS retention
FROM active JOIN sizes USING (cohort_week)
GROUP BY cohort_week, sale_week, cohort_size
