"""Send-time analytics on Spark.

From a log of mail events and the subscriber tables of a tenant, the library
selects an eligible audience, counts each member's recent activity per
weekday and hour ("cells"), gives every member a preferred weekday, hour and
best hour (or the population default when there is no history), turns those
choices into campaign trigger and recipient rows, and reports on opens by
campaign, country and time.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst prunes columns, pushes filters into the Parquet
scan and picks join strategies. Jobs in :mod:`mailtiming.plans` read the
tables of a data folder, write their outputs and return them.
"""

__version__ = "0.1.0"
