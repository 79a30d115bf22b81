"""wattlake: link AI-model usage logs to published energy scores with Spark.

The library reads usage exports, metering CSVs and folders of energy-score
CSV files, maps deployed model names to public model identifiers through a
catalog, joins every usage line to the scores of its model, and reports
whether the data covers a given month.  Every step is a plain function over
Spark DataFrames and Columns; nothing is collected to the Spark driver except small
metadata (header names, catalog checks).
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
