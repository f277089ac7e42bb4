"""roadlens: road-traffic, weather and collision analytics on Spark.

The package cleans differently shaped source extracts, aligns them by hour and
place (an exact key join and a nearest-point join within a radius), profiles
their quality, derives calendar, weather and congestion features, trains and
tunes volume and congestion models with Spark MLlib, and scores tables or
streams of requests.  Everything is expressed as DataFrame operations so that
Catalyst plans it and a cluster runs it.

Sub-packages:

* ``sources``   declared schemas, readers and writers
* ``functions`` Column -> Column expressions (parsing, geometry, labels)
* ``operators`` DataFrame -> DataFrame building blocks (joins, fills, splits)
* ``ml``        feature encoding, oversampling, models, tuning, metrics
* ``plans``     end-to-end queries, each ``(spark, data_dir) -> DataFrame``
* ``streaming`` Structured Streaming jobs (ingest, scoring, request rates)
"""

__version__ = "0.1.0"
