"""Preparing text and vectors for model training: tokens, duplicates, screening and scoring."""
