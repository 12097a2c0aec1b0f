"""Preparing language-model training data: filtering, de-duplication, mixing, packing and scoring."""
