"""Training-data operators: deduplication, search, tokenizing, scoring and filtering of text at scale."""
