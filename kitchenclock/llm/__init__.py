"""Operators that turn a raw text corpus into training data for language models.

All operators follow these conventions; operator-specific behavior is described in each docstring:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- doc_id is a nullable integer that need not be unique. Every input row is counted, including duplicates.
- An operator reads only the columns it documents. Other columns never cause name collisions with its output.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written to the shared directory set by ``spark.checkpoint.dir``, to tolerate executor loss.
"""
