"""Operators that turn a large document corpus into training data.

Each module holds one operator as ``DataFrame -> DataFrame`` functions with
parameters; ``shoplake.llm.queries`` applies them to a folder of tables.
"""
