"""Text corpus preparation for language model training: filter, deduplicate, tokenise and pack.

Documents are rows with an integer ``doc_id`` and a ``text``. A *word* is a run of characters other
than ASCII whitespace. Nothing else in the package depends on this subpackage.
"""
