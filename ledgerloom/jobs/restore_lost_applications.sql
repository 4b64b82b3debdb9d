-- The upgraded registry and the rows it lost.
SELECT * FROM applications_target
UNION ALL
SELECT * FROM applications a
WHERE (id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM applications_target t WHERE t.id = a.id))
   OR (id IS NULL AND NOT EXISTS (
         SELECT 1 FROM applications_target t
         WHERE t.id IS NULL AND t.app_version IS NOT DISTINCT FROM a.app_version
           AND t.database_version IS NOT DISTINCT FROM a.database_version
           AND t.last_updated IS NOT DISTINCT FROM a.last_updated
           AND t.installation_platform IS NOT DISTINCT FROM a.installation_platform))
