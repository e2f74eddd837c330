"""Column functions: scalars, bucketings, measures and text counts.

Everything here builds ``Column`` expressions from built-in Spark functions,
so they run inside whole-stage code generation and never leave the JVM.
"""
