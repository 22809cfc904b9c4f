"""Training-data operators: filtering, de-duplication, search, formatting and packing."""
