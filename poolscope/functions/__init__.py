"""Scalar expressions that use only Spark built-in functions, so evaluation stays in the JVM.

Expressions that jobs nest or generate in bulk take and return SQL strings for use
with ``selectExpr``; the rest return a ``Column``.
"""
