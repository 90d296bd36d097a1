"""The jobs.  Each module holds DataFrame-to-DataFrame plans plus ``*_job``
functions of ``(spark, tables_dir)`` that read the tracker's tables and run them.
"""
