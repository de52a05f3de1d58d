"""Training-data operations: mixing, sharding, filtering, search, deduplication, tokenising, archiving."""
