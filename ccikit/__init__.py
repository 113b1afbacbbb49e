"""Charlson Comorbidity Index scoring and analyses on Apache Spark.

``ccikit.plans`` holds the jobs (each ``job(spark, data_dir, **options)``),
``ccikit.operators`` the DataFrame-to-DataFrame steps they are built from,
``ccikit.functions`` the catalogue and code rules, ``ccikit.sources`` readers,
sinks and keyed merges, and ``ccikit.streaming`` the Structured Streaming jobs.
"""
