"""Store maintenance: upserts, compaction, retention, auditing and derived tables."""
