"""Text-corpus operators: extraction, filtering, de-duplication, packing and sharding of training text."""
