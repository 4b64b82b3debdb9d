"""ledgerloom: load, merge, report on and reconcile an order warehouse with Spark.

The package turns delimited order and product files and JDBC tables into typed staging
tables, merges changed orders by newest version, builds a sales fact table with its
summary, datamart and report layers (whole, one day at a time, or as dated snapshots) and
checks that a migrated table still holds every source row.  Every step is a DataFrame
transformation; tables are written through the Spark catalog.
"""
