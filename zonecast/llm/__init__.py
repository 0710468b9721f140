"""Text corpus preprocessing for language-model training.

Each module implements one operator, `jobs` applies them to a folder of tables, and `support`
contains shared utilities. Nothing else in zonecast depends on this package.

Every operator follows these conventions unless its docstring says otherwise:

* A document is a row with `doc_id` and `text`. Null text is treated as an empty string.
* Every input row gets its own result, including duplicate rows and rows with null or duplicate
  IDs. Empty input produces empty output.
* Other columns pass through unchanged, but one with the name of an output column is overwritten.
* Each text is processed in full, so a task needs memory for its longest text plus a multiple of
  that as working memory. To limit this overhead, the deduplicators, the classifier and the token
  counter hash long texts in chunks.
"""
