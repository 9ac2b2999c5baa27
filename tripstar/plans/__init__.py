"""Jobs: the warehouse loads and the reports, checks and models built on them.

Every job function here takes ``(spark, data_dir)``, where ``data_dir`` holds
the raw inputs (``trip_records``, ``trip_records_text`` and ``zone_lookup``
Parquet tables), and returns a DataFrame.
"""
