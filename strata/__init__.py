"""strata: a PySpark library for the data work of a retail lake.

Raw deliveries land untouched, get cleaned and quarantined, feed a star schema
with a type-2 customer dimension, and drive reports, quality checks, change
capture, time series, graph analysis and Structured Streaming jobs.  Every job
is a DataFrame-in, DataFrame-out composition of Spark's built-in operators.
"""

from strata.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
