"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Each operator reads only the specified columns,
so other input columns never collide with its internal ones. Operators that accept ``keep`` pass
those input columns through to the output. A result column overwrites a passthrough column of the
same name.
"""
