"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenisation.

Every operator takes a DataFrame of documents with a long ``doc_id`` and a string ``text``. Null text is
treated as empty. Other columns are ignored regardless of name, and filters pass them through unchanged.
"""
