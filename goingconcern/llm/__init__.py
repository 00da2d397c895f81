"""Operators that prepare a text corpus for training a language model.

All operators follow these conventions; see each docstring for operator-specific behaviour.

- Null text is treated as an empty string. Texts are always processed in full.
- Ids are integers and may be duplicated or null.
- Output columns overwrite input columns of the same name; all other columns are preserved.
- Empty input produces an empty result with the usual schema.
- Task memory scales with batch size and the longest single text, never with corpus size.
- Intermediate tables are stored under ``spark.checkpoint.dir`` and survive executor loss.
"""
