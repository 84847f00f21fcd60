"""Operators that turn a text corpus into training data for language models.

Each takes a DataFrame of documents with an integer `doc_id` and a string `text`. Unless its
docstring says otherwise, every operator handles edge cases as follows:

- Null text is treated as empty. Operators that rewrite documents leave it null.
- Texts are never truncated, regardless of length.
- Rows with the same `doc_id` and `text` are treated as one document, and each gets that document's
  result. Rows with the same id but different text are separate documents.
- Rows with a null id are processed normally and rank after all rows with a non-null id.
- Other columns are never read, regardless of name. Reports omit them; operators that filter or
  rewrite documents pass them through, and update an `n_chars` column when the text changes.
- Empty input produces an empty result with the usual schema.
"""
