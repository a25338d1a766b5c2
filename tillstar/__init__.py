"""tillstar: a PySpark engine that loads and maintains a retail star-schema warehouse.

Raw supermarket feeds (customers, products, stores, categories, order headers and
order lines, delivered in numbered batches) are staged, validated, cleaned,
conformed and loaded into a calendar dimension, three Type 2 slowly changing
dimensions and a sales fact kept current by hash-based change data capture.

Every step is a ``DataFrame -> DataFrame`` operator built from Spark's built-in
functions; the plans in :mod:`tillstar.plans` compose them into jobs.
"""

__version__ = "0.1.0"
