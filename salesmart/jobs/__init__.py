"""Runnable jobs: each takes a SparkSession and the folder holding the four
landing tables (``raw_orders``, ``raw_order_items``, ``raw_customers``,
``raw_products`` as Parquet) and returns the job's result DataFrame.

Jobs that replay landed data use a logical clock: their run time is the
latest landing time in the tables they read, and their as-of date is that
time's UTC date. A rerun over the same landed files therefore gives the same
rows, stamps included.
"""
