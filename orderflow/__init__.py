"""Sales ELT and reporting on Spark.

Regional sales feeds (India CSV headers and lines, a USA Parquet delivery and
raw UK invoice CSV lines) are landed, typed, conformed into one order-line
fact table and summarised into reporting marts.  Every step is a DataFrame
transformation built from Spark's own functions so that Catalyst plans it
and the work is spread over the cluster.
"""

__version__ = "0.1.0"
