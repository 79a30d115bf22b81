"""Jobs over a data directory: each takes ``(spark, data_dir, ...)`` and returns a DataFrame.

The data directory holds one Parquet table per input (``usage_daily``,
``model_catalog``, ``score_files``, ``energy_readings``).  Keyword
parameters default to the February 2026 monthly run: score folder
``energy_score_data_02_26`` and as-of date 2026-02-15.
"""

# The monthly run the jobs reproduce by default: its score folder and as-of date.
DEFAULT_SCORE_FOLDER = "energy_score_data_02_26"
DEFAULT_AS_OF = "2026-02-15"
