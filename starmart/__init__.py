"""starmart: a retail sales warehouse on Spark.

Flat sale lines from CSV deliveries or a relational staging table are typed,
keyed and modelled as a star schema (six dimensions and a sales fact); six
sales marts are built from it, answered by reports, and published to columnar,
wide-column and document stores.  Everything runs as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
