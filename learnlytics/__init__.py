"""Learning analytics on Spark.

Builds per-enrolment and per-course features from enrolment, click-log and
assessment tables, trains and evaluates a withdrawal-risk model, turns courses
into vectors and finds similar courses, all as DataFrame jobs.

Layout:

* ``sources``   reading, ingesting and round-tripping tables
* ``functions`` column expressions (no data movement)
* ``operators`` DataFrame to DataFrame building blocks
* ``plans``     whole jobs that take ``(spark, tables_dir)``
* ``streaming`` the click log read as a stream
"""

__version__ = "0.1.0"
