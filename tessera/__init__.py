"""tessera: tabular checks, descriptive statistics, model selection and stream
scoring, written as Spark DataFrame, MLlib and Structured Streaming jobs.

Operators take DataFrames and column names and return lazy DataFrames; only
small statistics, level lists and model parameters ever reach the Spark driver.
"""

__version__ = "0.1.0"
