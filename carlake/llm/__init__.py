"""Operators that turn raw documents and web pages into training data.

Each module holds one operator with its own general interface; ``jobs`` binds
them to the ``documents``, ``pages``, ``benchmark`` and ``labels`` tables.
Nothing else in the library imports this package.
"""
