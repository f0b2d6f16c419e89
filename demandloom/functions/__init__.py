"""Column expressions that use only built-in Spark functions and are independent of ANSI mode and time zone.

Helpers applied to many columns take column names and build SQL strings. Each ``Column`` method call
makes several round trips to the JVM, which would add up to seconds for a wide plan.
"""
