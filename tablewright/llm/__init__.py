"""Text corpus preprocessing for language-model training: filtering, deduplication, tokenization and search.

Nothing else in the library depends on this package. Its operators follow these conventions:

- Texts are processed without truncation, and a null text is treated as an empty string.
- IDs are integers. Each operator documents how it handles null or duplicate IDs.
- An output column overwrites an input column of the same name; other columns never affect the result.
- Empty input produces an empty result with the usual output schema.
"""
