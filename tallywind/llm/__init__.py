"""Text preprocessing for language model training: extraction, filtering, deduplication and packing.

Operators read only their documented columns. Null text is treated as an empty string, and empty
input produces empty output. Operators that compare documents need a unique key, so they drop rows
with a null ``doc_id`` and deduplicate by ``doc_id``, keeping the lexicographically greatest text.
"""
