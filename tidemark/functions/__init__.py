"""Column-expression helpers shared by the operators.

Everything here builds Spark ``Column`` expressions, so it runs inside the JVM
and whole-stage code generation; nothing calls back into Python per row.
"""
