"""The named jobs.  Each public job takes ``(spark, source_dir)``, reads the
source tables it needs from ``source_dir`` and returns a DataFrame; jobs that
write tables or files do so under a fresh run folder inside the shared folder
the session names in ``spark.checkpoint.dir``."""
