"""sightline: object-detection analytics on Apache Spark.

Camera frames arrive as JSON messages on a log topic; a detector turns each
frame into scored boxes; a star schema (class and source dimensions, a
detection fact table and an hourly summary) serves reports and quality checks.

Every step is a ``DataFrame -> DataFrame`` function that runs on the executors:

- ``sightline.sources``    table, image-folder and message readers and writers
- ``sightline.functions``  column expressions (exact rounding, clocks, PNG codec)
- ``sightline.operators``  message parsing, detection post-processing,
                           warehouse loading, reports and quality checks
- ``sightline.plans``      whole jobs over a warehouse folder, ``(spark, root)``
- ``sightline.streaming``  the Structured Streaming detection job
"""

__version__ = "0.1.0"
