"""Prepare a text corpus for language model training: filter, deduplicate, tokenize and pack it.

A *documents* DataFrame has the columns ``doc_id`` and ``text``. Unless an operator says otherwise:

- Null text is treated as empty, and invalid UTF-8 bytes as replacement characters.
- Text is processed in full, without truncation.
- Every row gets its own result, even if its ``doc_id`` is null or duplicated.
- Empty input produces an empty result with the usual schema.
- Other columns are ignored, so their names can't collide with output columns.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, which
``numpy.frombuffer(ids, "<u4")`` reads without copying.
"""
