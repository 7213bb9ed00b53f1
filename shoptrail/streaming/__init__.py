"""Restartable streaming jobs that keep tables up to date as new files land.

Events may arrive arbitrarily late, so watermarks cannot be used to evict state. History that grows
with data volume is therefore stored in tables, and Spark's state store is kept small.
"""
