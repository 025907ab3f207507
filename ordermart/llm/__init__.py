"""Operators that turn raw text into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Null text is treated as empty, and text is processed in full without truncation.
- Each input row produces one output row, even if its id is null or duplicated. Rows with the same
  id and text are treated as one document and get the same result.
- Other columns pass through. A column with the same name as an output column is overwritten.
- Empty input produces an empty result with the same columns.
"""
