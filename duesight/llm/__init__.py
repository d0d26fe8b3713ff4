"""Text preprocessing for language model training: filtering, deduplication, privacy and packing.

The operators share these conventions:

- A documents table has an integer ``doc_id`` and a string ``text``; a pages table has ``page_id``,
  ``url`` and ``html``. All columns are nullable and duplicate rows are allowed.
- Null text is treated as an empty string. Texts are always processed in full.
- An operator that evaluates rows returns each input row once, with its original columns plus the
  result columns. A result column overwrites an input column of the same name.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.
  Those created inside ``with Scratch(spark):`` are deleted when the block exits.
"""
