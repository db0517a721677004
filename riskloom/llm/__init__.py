"""Text preprocessing for language-model training: filtering, deduplication, labelling and tokenization.

Every operator takes a DataFrame with a `text` column; those that compare or order documents also need an integer
`doc_id`. Unless documented otherwise, all operators handle edge cases the same way:

- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Text is never truncated.
- There is one output row per input row, including duplicates. Empty input produces empty output.
- Other columns pass through, including nulls. An input column with the same name as an output column is overwritten.
"""
