"""Structured Streaming jobs: de-duplicated units, fatal-crash alerts, daily counts with a
lateness bound, and the batch report kept current over arriving rows."""
