"""Greenhouse-gas inventory warehouse on Spark.

The package turns reporting-variable catalogs, sector reports and activity
spreadsheets into a versioned star schema on Parquet, validates every row with
a reason for what it sets aside, and answers the reporting views over it.
"""
