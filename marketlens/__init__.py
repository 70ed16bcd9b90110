"""Marketplace analytics on Spark.

Jobs over the ten operational marketplace tables (members, categories, products,
posts, purchases, item_history, payment_methods, payments, carriers, shipments),
the landed log of catalog API responses and the raw lines of three yearly
indicator files. Every job is a function from a SparkSession and a table root
(or from DataFrames) to a DataFrame, expressed with the DataFrame API so that
Catalyst plans it and the work runs on the executors.
"""

__all__ = ["session", "schema"]
