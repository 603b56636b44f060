"""Prepare a text corpus for language model training: filter, deduplicate, mix, count, pack and shard.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column, and follow these conventions:

- null text is treated as empty, and texts are never truncated;
- a word is a run of any characters except space, tab, line feed, vertical tab, form feed and carriage return;
- other columns may have any name, and are either ignored or passed through unchanged;
- empty input produces an empty result with the usual schema;
- reused intermediate results are written to `spark.checkpoint.dir`, so losing an executor only costs time.

Nothing else in the library depends on this package.
"""
