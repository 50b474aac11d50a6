"""issuelens: issue-tracker activity analytics on Spark.

The package turns landed tracker API responses and raw snapshot tables into
typed staging rows, per-repository summaries, data-quality checks and the
panels of a filtered report.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst plans the whole job and nothing passes through the driver.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
