"""Built-in queries and jobs.

A query takes ``(spark, data_dir)``, where ``data_dir`` holds the sales tables as
``<table>.parquet``, and returns a DataFrame. A job named ``run_*`` takes explicit input and output
locations; the corresponding query calls it with a new directory in the shared workspace.
"""
