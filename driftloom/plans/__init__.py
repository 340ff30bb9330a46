"""Prebuilt batch jobs for the tables in :mod:`driftloom.sources.tables`.

Each job is a function that takes ``(spark, data_dir)`` and returns its main result. Jobs that also
write tables or reports take ``out_dir``. Where a result can be expressed in SQL, ``<job>.sql`` next
to the code provides an independent reference implementation, and the tests compare the two.
"""
