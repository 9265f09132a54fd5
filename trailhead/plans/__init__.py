"""End-to-end jobs, one module per workflow.

Each module has pure functions from DataFrames to a DataFrame and ``run_*``
functions taking ``(spark, base_dir)`` that read the stored tables and run
the job at the reporting clock (see ``trailhead.plans.clock``).
"""
