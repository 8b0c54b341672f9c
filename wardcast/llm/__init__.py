"""Corpus preprocessing for language model training: filtering, deduplication, redaction, tokenization and packing.

Unless documented otherwise, operators take a DataFrame with `doc_id` and `text` columns. They share these conventions:

- Null text is treated as an empty string, and text is processed in full regardless of length.
- Invalid UTF-8 bytes are treated as U+FFFD.
- Empty input produces an empty result with the same output schema.
- Extra columns never affect the result. Passthrough columns are overwritten by output columns of the same name.

Each operator documents how it handles ties, null IDs and duplicate rows. The rest of the library never imports this
package.
"""
