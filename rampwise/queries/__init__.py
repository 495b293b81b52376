"""Ready-made questions about a Parquet extract, each a function of a session and the extract's folder.

Those that run a job let it write to a scratch folder and return its main result; to keep the files,
call the job in ``rampwise.plans``. Each ``..._sql`` module states the same results in plain DuckDB
SQL over the raw tables, and the tests compare the two.
"""
