"""basketry: a Spark-native engine for grocery order histories.

It lands raw order tables, cleans and profiles them, builds user, product and
user-product features, and trains, compares, tunes and explains models that
predict which products a customer will buy again and how many days will pass
before their next order.  Every stage is a Spark DataFrame job, so the same
code runs on a laptop session and on a large cluster.

Layout:

* ``sources``   - declared schemas, readers, zip archives, CSV export.
* ``functions`` - reusable column expressions (clipping, hashing, noise).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``streaming`` - Structured Streaming ingestion of headers and lines.
* ``plans``     - runnable jobs taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
