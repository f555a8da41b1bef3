"""Corpus preparation operators for training data: mixing, filtering, de-duplication, tokens."""
