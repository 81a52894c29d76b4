"""Text corpus preparation for language model training: filtering, deduplication, privacy and data mixing.

The operators take documents with a ``text`` column and, where required, a ``doc_id``. Operators that add
columns pass all other columns through, and overwrite any input column with the same name as an output column.
Nothing else in the library depends on this package.
"""
