"""Text corpus preparation for language model training: filtering, deduplication, mixing and sharding.

Operators take a DataFrame of documents with a ``text`` column. Those that compare documents also require an integer
``doc_id``. Other columns pass through unchanged, unless overwritten by an output column of the same name.
"""
