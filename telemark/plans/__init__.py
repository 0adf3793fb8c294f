"""End-to-end jobs and reports over the call tables.

Each public function here with the signature ``(spark, tables_dir)`` reads
the tables it needs from ``tables_dir`` and returns a DataFrame.
"""
