"""Operators that prepare text corpora for language models: scoring, mixing, search,
extraction, linking, near-duplicate removal, packing, redaction and language labels."""
