"""Jobs: each loads its tables from a data folder and runs one plan.

Every job takes ``(spark, root)`` plus keyword parameters with the
defaults a daily operator would use, and returns a DataFrame.
"""
