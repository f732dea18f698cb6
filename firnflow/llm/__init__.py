"""Text corpus preparation for language-model training: filtering, deduplication, scoring and tokenisation.

Nothing else in the library depends on this package. Its document operators read the ``doc_id`` (integer)
and ``text`` columns and ignore all others, regardless of their names.
"""
