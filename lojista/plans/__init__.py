"""Reports. Each module holds DataFrame-level functions, ``run_*`` jobs taking
``(spark, tables_dir)``, and reference SQL (DuckDB dialect) stating the result
of each report over the same tables, used by the test suite."""
