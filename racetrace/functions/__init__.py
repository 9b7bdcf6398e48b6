"""Scalar expression builders.

They take and return Spark SQL expression strings, so they compose inside ``selectExpr``, ``where`` and
:func:`racetrace.functions.expressions.alias_exprs`, and they all run on the JVM.
"""
