"""Corpus preparation for language-model training: counting, cleaning, de-duplicating and packing text."""
