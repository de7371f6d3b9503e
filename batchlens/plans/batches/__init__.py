"""Per-batch summaries, comparisons between batches and validation of batch records."""
