"""verdant: k-means clustering of plant measurement records on Spark.

The package validates incoming records, splits datasets reproducibly,
standardises features, fits and stores k-means models, assigns rows to
clusters in batch or with Structured Streaming, measures the result and
refits models on recent data with state that survives a restart.

Subpackages:

* ``functions``  column-expression builders (number checks, distances, hashes)
* ``sources``    readers and writers (Parquet tables, CSV, feed streams, models)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs over the stored tables
* ``streaming``  Structured Streaming jobs and the online refit loop
"""

__version__ = "0.1.0"
