"""Text corpus preprocessing for language model training.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. All operators follow these conventions:

- Null text is treated as an empty string, and texts are always processed in full.
- A null ``doc_id`` sorts last.
- Other columns pass through unchanged, except that an output column replaces an input column of the same name.
- Empty input produces an empty result with the usual schema.
"""
