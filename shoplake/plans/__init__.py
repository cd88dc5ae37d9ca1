"""Runnable jobs and reports. Each takes (spark, data_dir) and returns a DataFrame."""
