"""Jobs that write output: loads, the chart pipeline stages, refreshes, archives and quarantines.

They take DataFrames and target directories, and are safe to rerun after a failure.
"""
