"""Jobs over the stored tables: each query function takes ``(spark, root)`` and
returns a DataFrame; job functions also write the tables they maintain."""
