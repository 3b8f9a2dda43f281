"""Text-corpus operators: cleaning, deduplicating, tokenizing, packing, searching and auditing training data."""
