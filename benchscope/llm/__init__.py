"""Training-data operators: scoring, cleaning, deduplicating and packing text corpora."""
