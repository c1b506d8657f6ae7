"""Training-data operators over a text corpus: filtering, deduplication, mixing and encoding."""
