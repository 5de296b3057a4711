"""Operators that turn a raw text corpus into training data. Nothing else in the library depends on them.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

* Null text is treated as an empty string, and text is never truncated.
* A word is a sequence of characters other than ASCII whitespace.
* Extra input columns do not affect an operator. If they are passed through, an output column overwrites
  an input column of the same name.
* An empty corpus produces an empty result with the usual schema.
"""
