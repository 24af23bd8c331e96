"""Text corpus preprocessing for language model training.

Unless stated otherwise, operators expect documents with `doc_id` and `text` columns. Operators
that add columns overwrite existing columns of the same name and preserve all others.
"""
