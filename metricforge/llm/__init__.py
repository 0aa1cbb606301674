"""Training-data operators: scoring, filtering, de-duplication, search and packing of text."""
