"""Table maintenance: upserts, late-data corrections and compaction."""
