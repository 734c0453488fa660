"""Text preprocessing for language model training: extraction, filtering, deduplication, mixing and tokenization.

Operators take *documents*: a DataFrame with an integer `doc_id` and a string `text`. Reporting operators return
`doc_id` plus their own output columns, and ignore any other input columns. Filtering operators return the input
columns unchanged. As a result, input columns cannot collide with the column names used in this package.
"""
