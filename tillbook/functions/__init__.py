"""SQL expression builders shared by the jobs.

They take and return Spark SQL strings, so each expression needs one JVM call instead of one per
operator, which saves seconds in every micro-batch of the streaming load. Only column names and
library constants are interpolated into the SQL, never data values or caller-supplied values.
"""
