"""salesmart: a Spark-native batch analytics pipeline for an online shop.

Raw landed feeds (orders, order lines, customers, products) are appended to an
audited bronze history, cleaned and deduplicated into silver tables, and
aggregated into partitioned gold tables and serving views. Every step is a
``DataFrame -> DataFrame`` function built from Spark's own expressions, so
Catalyst plans, prunes and pushes down the whole chain.
"""

__version__ = "0.1.0"
