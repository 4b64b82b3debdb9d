-- Multiset difference in both directions.
SELECT *, 'source_only' AS side FROM (SELECT * FROM applications EXCEPT ALL SELECT * FROM applications_target) a
UNION ALL
SELECT *, 'target_only' AS side FROM (SELECT * FROM applications_target EXCEPT ALL SELECT * FROM applications) b
