"""Named jobs and reports over a dataset folder. Each takes `(spark, data_dir)`.

A query that writes tables uses its own temporary store in the cluster's shared folder, which exists
for the lifetime of the application, and returns the data read back from it. To persist the tables,
run the job in `stopwise.plans` or `stopwise.streaming` on a store of your choice.

Queries that can be expressed in SQL have an independent DuckDB implementation in an adjacent `.sql`
file.
"""
