"""Text corpus preparation for language-model training: filtering, deduplication and packing.

Every document operator takes a DataFrame with ``doc_id`` and ``text``, and follows these rules:

- ``doc_id`` is the document key. Rows with a null key are dropped, and rows with the same key are
  deduplicated by keeping the one whose text sorts last.
- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- Ties are broken by the smallest ``doc_id``.
- An empty input produces an empty result with the usual schema.
- Extra columns are never read, regardless of their names or values. Reports omit them; functions
  that return documents pass them through.
"""
