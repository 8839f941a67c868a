"""Preparing text corpora for language-model training: extraction, cleaning, mixing and packing."""
