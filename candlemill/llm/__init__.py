"""Operators that turn a text corpus into training data for language models.

This package requires the ``llm`` extra and is not imported by the rest of the library.

Documents are rows with ``doc_id`` and ``text``. In all operators, null text is treated as empty,
invalid UTF-8 is decoded as U+FFFD, text is never truncated, and empty input produces empty output.
Operators read only their documented columns, so other columns can have any name; filters pass
them through unchanged.
"""
