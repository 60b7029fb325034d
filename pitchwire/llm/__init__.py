"""Corpus preparation for language-model training: duplicates, quality,
language, tokens, packing and page text, as Spark jobs over document tables."""
