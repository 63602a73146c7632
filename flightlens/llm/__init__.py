"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- operators return one row per input row, so empty input produces empty output and duplicate rows
  are preserved;
- other columns pass through unchanged, unless overwritten by an output column of the same name;
- null text is treated as empty, and remains null if the text is returned;
- a null ``doc_id`` sorts last;
- texts are processed in full. Task memory scales with the longest text, not with corpus size.

Nothing else in the library imports this package.
"""
