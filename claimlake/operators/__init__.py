"""DataFrame-to-DataFrame building blocks: reductions, merges, decoding, documents,
processing states, the outbox and reports."""
