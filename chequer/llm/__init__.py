"""Operators for preparing text as training data: quality, near copies,
repeated passages, benchmark leaks, personal data, mixing, sharding, token
counts and packed token ids, and a nearest-neighbour search for vectors."""
