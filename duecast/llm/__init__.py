"""Operators that turn a table of documents into training data for language models.

All operators read the columns ``doc_id`` (an integer) and ``text``, and follow these rules:

- Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
- Rows with a null ``doc_id`` can't be identified in the output and are dropped.
- Texts are never truncated, and an empty input produces an empty result.
- Extra columns never affect an operator, regardless of their names.

Each operator's docstring describes how it breaks ties and handles duplicate ids.
"""
