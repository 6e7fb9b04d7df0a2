"""Row-level rules, as Spark SQL expressions.

Every function takes a SQL string (usually a column name) and returns a SQL string for `selectExpr`,
`where` or `expr`. A wide projection therefore needs one Py4J call rather than one per operator.
"""
