"""Text corpus preparation for language model training: filtering, deduplication, decontamination and tokenization.

Every operator takes a DataFrame with an integer `doc_id` and a string `text`. Unless documented otherwise, it returns
one row per input row, with all input columns plus its own output columns. These rules apply to all operators:

- Null text is treated as an empty string, and text is never truncated.
- An input column with the same name as an output column is replaced. All other columns pass through, including nulls.
- "Earlier" means a smaller `doc_id`. Null ids sort last, and ties are broken by a hash of the text.
- Rows with the same id and text are treated as one document. Each gets that document's result.
- Empty input produces empty output.
"""
