"""Preparing text for language-model training: formatting, filtering, mixing, encoding and search."""
