"""Text corpus preparation for language model training: filtering, deduplication, packing and archiving.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns; ``jobs`` runs them on a data
directory. The rest of the library does not depend on this package.
"""
