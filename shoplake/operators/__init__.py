"""Lazy DataFrame operators: cleaning, data quality, summaries and reports.

Every function here takes DataFrames and returns a DataFrame without running
a Spark job; callers decide when to write or collect.
"""
