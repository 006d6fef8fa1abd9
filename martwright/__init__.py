"""martwright: a Spark-native sales-analytics warehouse.

It stages landed transaction batches and JSON market feeds, scores their
quality with built-in and user-written checks, loads valid sales into a star
schema with stable surrogate keys and repeatable upserts, and answers revenue,
product, customer and sales-rep questions.  Every operator is a function over
``DataFrame``s, planned by Catalyst; storage lives in ``sources.warehouse``.
"""

__version__ = "0.1.0"

__all__ = ["functions", "operators", "plans", "schemas", "session", "sources", "streaming"]
