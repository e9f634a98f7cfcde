"""Text corpus preprocessing for language-model training.

Documents are rows with an integer ``doc_id`` and a string ``text``. Both are nullable, ids need not
be unique, and extra columns are allowed. An operator that adds a column replaces an existing one
of the same name.
"""
