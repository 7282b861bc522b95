"""geomarts: geospatial marts over a geotagged social event log, built on Spark DataFrames.

From a date-partitioned event log and a city list the library assigns every event to its
nearest city and builds three marts:

* a user mart (current city, home city, travel history, local time),
* a zone mart (weekly event counts per city),
* a friend-recommendation mart (nearby co-subscribers who never messaged each other).

Every step is a function from DataFrames to a DataFrame written with built-in Spark
expressions, so Catalyst can prune columns, push filters into the Parquet scan and keep
the work inside whole-stage code generation.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
