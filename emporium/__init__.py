"""emporium: a Spark-native warehouse for marketplace orders.

Raw exports of customers, orders, items, payments, reviews, products, sellers,
geolocation and category translations are loaded into typed staging tables,
cleaned, modelled as a star schema (five dimensions, four facts) and reported on
through analytical views and data-quality checks.  Every step is a DataFrame
transformation, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
