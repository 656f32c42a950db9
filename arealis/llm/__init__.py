"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column, and follows these rules:

- Null text is treated as an empty string, and long texts are never truncated.
- IDs may be null or duplicated. Rows with the same ID and text get the same result; rows that share only an ID are
  different documents. Wherever order matters, IDs sort ascending with nulls last.
- Empty input produces an empty result with the usual schema.
- Extra input columns do not affect an operator. When it appends columns, they replace input columns of the same name.
- The input may be evaluated more than once, so it must be deterministic.
"""
