"""Retail warehouse on Spark.

Turns raw marketplace exports (customers, orders, items, payments, reviews, products, sellers,
geolocation and a category translation) into a star schema of four dimensions and two facts, checks
it, and answers the sales questions of a dashboard with DataFrame operations only.
"""

__all__ = ["schemas"]
