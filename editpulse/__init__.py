"""editpulse: edit-log analytics and burst detection on Apache Spark.

The package turns raw revision logs into typed tables, rolls edits up by
article, user and time, learns each user's normal edit rate, flags users who
edit too fast in a live message stream, and answers the monitoring queries of
the live service. Everything is expressed with DataFrames, Spark SQL functions
and Structured Streaming, so Catalyst plans each job and the work scales out
with the cluster.
"""

__version__ = "0.1.0"
