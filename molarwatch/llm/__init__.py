"""Training-data operators: tokens, packing, deduplication, search, quality, secrets, licences, mixing."""
