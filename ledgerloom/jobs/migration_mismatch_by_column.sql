-- Ids on both sides whose set of values of a column differs, per column.
WITH s AS (
  SELECT DISTINCT id, 'app_version' AS column_name, CAST(app_version AS VARCHAR) AS v FROM applications
  UNION SELECT DISTINCT id, 'database_version', CAST(database_version AS VARCHAR) FROM applications
  UNION SELECT DISTINCT id, 'last_updated', CAST(last_updated AS VARCHAR) FROM applications
  UNION SELECT DISTINCT id, 'installation_platform', CAST(installation_platform AS VARCHAR) FROM applications
), t AS (
  SELECT DISTINCT id, 'app_version' AS column_name, CAST(app_version AS VARCHAR) AS v FROM applications_target
  UNION SELECT DISTINCT id, 'database_version', CAST(database_version AS VARCHAR) FROM applications_target
  UNION SELECT DISTINCT id, 'last_updated', CAST(last_updated AS VARCHAR) FROM applications_target
  UNION SELECT DISTINCT id, 'installation_platform', CAST(installation_platform AS VARCHAR) FROM applications_target
), both_ids AS (
  SELECT id FROM applications INTERSECT SELECT id FROM applications_target
), diff AS (
  (SELECT * FROM s EXCEPT SELECT * FROM t) UNION (SELECT * FROM t EXCEPT SELECT * FROM s)
), names(column_name) AS (
  VALUES ('app_version'), ('database_version'), ('last_updated'), ('installation_platform')
)
SELECT n.column_name, CAST(count(DISTINCT b.id) AS BIGINT) AS ids_differing
FROM names n
LEFT JOIN diff d ON d.column_name = n.column_name
LEFT JOIN both_ids b ON b.id IS NOT DISTINCT FROM d.id
GROUP BY n.column_name
