"""End-to-end plans: incremental feature and scoring runs, and the detect-and-explain job."""
