"""Row-level building blocks, as Spark SQL expressions.

Every function takes SQL expressions and returns one, ready for ``selectExpr`` or ``F.expr``. A
projection over dozens of features, unrolled for code generation, is sent to Spark as a few strings;
building it from ``Column`` objects would take hundreds of JVM calls, at a millisecond each.
The expressions give the same results with ANSI mode on or off.
"""
