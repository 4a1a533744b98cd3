"""Column expressions that require no shuffle or Python UDF and are independent of the session time zone.

Arguments of type ``str`` accept a column name or any SQL expression.
"""
