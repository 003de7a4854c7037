"""Scalar expression helpers that run within Spark's generated code.

They take their operand as a SQL expression string, such as a column name or `cells[0].header`, and
return a Column. Escape column names derived from data with `names.quoted` first.
"""
