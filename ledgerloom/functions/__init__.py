"""Builders for scalar Spark SQL expressions.

Each function takes a SQL string (usually a column name) and returns a SQL string, for use in
`selectExpr`, `where`, `spark.sql` or the helpers in `sql`. A whole expression therefore needs one
JVM call instead of one per operator, and is fully covered by code generation. User-supplied values
are never interpolated into these strings; they go through `pyspark.sql.functions.lit`.
"""
