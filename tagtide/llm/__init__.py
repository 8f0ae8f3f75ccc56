"""Text preprocessing for language model training: filtering, deduplication, mixing, tokenization and archiving.

Nothing else in the library depends on this package. Unless documented otherwise:

- operators read ``doc_id`` and ``text`` and ignore all other columns, regardless of name;
- null text is treated as an empty string, and a null ``doc_id`` is treated as a regular id;
- reports have one row per input row, so duplicates are preserved and empty input produces empty output;
- filters preserve all input columns.
"""
