"""vulnspark: vulnerability-record analytics on Spark.

Raw CVE JSON documents are parsed against a declared schema, gated, stored as
a bronze table, normalised into two silver tables (one row per record, one
row per affected product) and reported on.  Every operator is a function from
DataFrames to a DataFrame built from Spark's own expressions.
"""

__version__ = "0.1.0"
