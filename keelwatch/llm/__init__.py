"""Text corpus preparation for language model training: filtering, deduplication and packing.

Documents are rows with ``doc_id`` and ``text`` columns. Operators read only their documented
columns, so other columns can have any name. Unless noted otherwise, a word is a run of characters
other than ASCII whitespace, and null text is treated as empty.
"""
