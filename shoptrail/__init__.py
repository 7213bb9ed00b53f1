"""Clickstream analytics for web shops on Apache Spark.

Hourly feed archives are loaded into four raw tables, one wide event table (core) and a purchases
mart. These back the dashboard, the load checks and the behaviour and marketing reports.
"""

__version__ = "0.1.0"
