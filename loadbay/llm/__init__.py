"""Text preprocessing for language model training: filtering, deduplication, tokenization and data layout.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless documented
otherwise, null text is treated as an empty string, and an empty input produces an empty result. Output
columns overwrite existing columns of the same name, and extra input columns never affect the result.
Nothing else in the library depends on this package.
"""
