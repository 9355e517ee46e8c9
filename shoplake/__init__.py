"""shoplake: a layered warehouse for online-shop clickstreams, built on PySpark.

Raw view, cart, remove-from-cart and purchase events are landed as typed
Parquet, cleaned into a month-partitioned detail table, summarised by user,
product and month, and turned into reports (funnels, brand rankings, hourly
activity, customer value tiers and more).  Every transformation is a lazy
``DataFrame -> DataFrame`` function made of Spark built-in expressions, so
Catalyst plans it and Tungsten runs it; only the jobs in ``plans`` and
``streaming`` write tables.
"""

__version__ = "0.1.0"
