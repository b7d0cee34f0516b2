"""Prepare a text corpus for language-model training: filter, deduplicate, mix, tokenize, pack and store it."""
