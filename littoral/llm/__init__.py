"""Training-data operators: text filtering, de-duplication, tokenising and formatting.

Each module holds one operator as ``DataFrame -> DataFrame`` functions with
their parameters as arguments, and a ``*_query`` function that applies it to
the tables of a folder. Nothing else in the library imports this package.
"""
