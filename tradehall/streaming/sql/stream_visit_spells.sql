WITH marked AS (
    SELECT *, visit_time > lag(visit_time) OVER (PARTITION BY user_id ORDER BY visit_time) + INTERVAL 30 MINUTE AS apart
    FROM (SELECT DISTINCT * FROM visits WHERE visit_time IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (apart) OVER (PARTITION BY user_id ORDER BY visit_time) AS spell FROM marked
)
SELECT user_id, min(visit_time) AS spell_start, max(visit_time) AS spell_end, count(*) AS visit_count
FROM numbered
GROUP BY user_id, spell
