"""Ready-made jobs over a folder of tournament tables.

Each public function takes ``(spark, base_dir)`` - the folder holding the
``<table>.parquet`` files - and returns a lazy DataFrame (jobs that must
write tables also take an output folder).  Where a job's result can be
stated in plain SQL, the module keeps that SQL beside it as a constant; the
tests run it on DuckDB as an independent check.
"""
