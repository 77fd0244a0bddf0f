"""Operators that prepare text for training language models.

Each module holds one operator with a general interface over a DataFrame of texts;
``queries`` applies them to the ``documents`` and ``pages`` tables of a folder.
"""
