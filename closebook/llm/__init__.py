"""Text preprocessing for LLM training: extraction, filtering, deduplication, scanning and packing.

The operators take and return DataFrames. `queries` applies each to a directory of tables.

Unless documented otherwise, a documents table requires `doc_id` (an integer) and `text`, and:

- null text is treated as empty;
- ids may be null or duplicated, because a document's key is the combination of id and text;
- rows with the same id and text are one document, and each row gets that document's result;
- other columns may have any name and never affect the result;
- empty input produces an empty result with the usual schema.
"""
