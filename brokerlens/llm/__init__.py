"""Preparing training text at scale: archives, extraction, language, duplicates, search, tokens, packing."""
