"""brasa: Spark-native analytics for satellite fire detections.

The package cleans raw MODIS active-fire deliveries, derives calendar,
time-of-day and risk features, explores their distributions, trains and
evaluates a random-forest risk classifier and k-means clusters, and keeps
streaming views of arriving deliveries.  Every step is a DataFrame
transformation, so the same code runs on a laptop and on a cluster.

Subpackages
-----------
sources    reading the landing tables with declared schemas, and the
           workspace where prepared tables and fitted values are stored
functions  column expressions (date parsing, seasons, periods, risk levels)
operators  reusable DataFrame -> DataFrame steps (cleaning, fitting,
           statistics, sampling, metrics, clustering, classification)
plans      the jobs and named queries built from those steps
streaming  Structured Streaming jobs over arriving delivery files
"""

__version__ = "0.1.0"
