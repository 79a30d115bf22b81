"""Training-data preparation: text filters, deduplication, search, tokenisation and sharding."""
