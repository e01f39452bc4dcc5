"""Operators that prepare text for training language models.

Each module holds one operator as a function from DataFrame to DataFrame and
the query that runs it over a folder of tables. The rest of the library does
not import this package.
"""
