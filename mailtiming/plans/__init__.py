"""Jobs: each reads the tables of a data folder, runs one plan and returns it.

Every job takes ``(spark, data_dir)`` and optional :class:`RunSettings`.
Jobs that keep state write under :func:`mailtiming.sinks.job_location`.
"""
