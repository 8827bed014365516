"""Operators that turn raw text and web pages into training data for language models.

All operators follow these conventions:

- Input columns are preserved, regardless of their names. An output column overwrites an input
  column with the same name.
- Texts are processed in full, in linear time. Each text is handled by a single task, which needs
  up to about 20 times the text's size in memory.
- A null text is treated as empty and remains null in the output.
- Rows with the same id and text get the same results. A null id is treated as a regular id.
"""
