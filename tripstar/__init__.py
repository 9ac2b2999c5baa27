"""tripstar: a Spark-native taxi-trip warehouse.

Raw monthly trip files and zone reference deliveries are loaded into a bronze
layer, cleaned into silver and published as a gold star schema (date, location
and payment dimensions around a trip fact). Every step is a DataFrame or SQL
plan that Catalyst optimises; nothing runs row by row in Python.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
