"""Dashboard, catalogue, insight and search queries over the review table.

Each query has a DataFrame function over the loaded review table and a
``run_*`` function of ``(spark, data_dir)`` that reads the table from
``data_dir`` and calls it.
"""
