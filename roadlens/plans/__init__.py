"""End-to-end queries.  Each public query takes ``(spark, data_dir)`` and
returns a lazy DataFrame; jobs that write take an output path as well."""
