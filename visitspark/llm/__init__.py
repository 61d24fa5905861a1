"""Operators for preparing text corpora: deduplication, language, quality, mixing, tokens, pages and chats."""
