"""Text-corpus operators: cleaning, deduplicating, selecting and packing training documents."""
