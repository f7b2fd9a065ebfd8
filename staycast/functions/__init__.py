"""Column expressions. Nothing here runs a job or leaves the JVM.

Expressions that are built once per column of a wide table are written as SQL text. That takes one
call from Python to the JVM, where the Column API takes a dozen for every operator.
"""
