"""Domain jobs: each configures the generic operators for one business area.

Functions that take ``(spark, source_dir)`` are complete jobs: they read the raw tables under
``source_dir`` and return the result as a DataFrame. The others take DataFrames and compose.
"""
