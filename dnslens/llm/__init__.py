"""Preparing text and vectors for training language models: cleaning, search, mixing and packing."""
