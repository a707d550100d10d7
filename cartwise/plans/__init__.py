"""End-to-end jobs.  Each public job takes ``(spark, data_dir)`` plus keyword
parameters, reads the tables it needs from ``data_dir`` and returns a DataFrame;
jobs that persist results write below the session's shared folder."""
