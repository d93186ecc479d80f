"""Text preprocessing for language model training: filtering, deduplication, tokenization, packing.

Document operators take a DataFrame with an integer `doc_id` and a string `text`. Null text is
treated as empty, text is never truncated, and empty input produces empty output. Other columns are
ignored or passed through regardless of their names, except that an operator's documented output
columns overwrite input columns of the same name.
"""
