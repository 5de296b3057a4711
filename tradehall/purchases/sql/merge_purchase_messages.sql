SELECT *, false AS inserted FROM sales
UNION ALL
SELECT *, true FROM unarchived
