"""Text corpus preprocessing for language model training.

The rest of the library does not depend on this package. Its operators share these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Documents are processed whole. A task holds about 1 MB of text at a time, or one larger document.
- IDs are only labels. Rows with null or duplicate IDs are still treated as separate documents.
- ``carry`` lists the input columns to pass through to the output. On a name collision, the output
  column takes precedence. Filters return their input columns unchanged.
- Data that is read twice is first materialized to the shared scratch directory, so losing an
  executor only causes task retries.
"""
