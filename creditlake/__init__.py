"""creditlake: credit-risk data jobs on Spark.

Loan rows are landed as bronze, profiled, cleaned and turned into silver
features; default classifiers are trained, tuned and compared with MLlib; and
applications are scored in batch or with Structured Streaming. Every operator
takes a DataFrame plus column names and returns a DataFrame, so the work stays
in Spark's planner and only fitted statistics reach the driver.
"""

__version__ = "0.1.0"
