"""riskqa: data-quality, classifier-evaluation, monitoring, drift and release-gating jobs on Spark.

Every operator takes DataFrames and returns a DataFrame, so jobs compose with
``DataFrame.transform`` and Catalyst sees one plan end to end.
"""

__version__ = "0.1.0"
