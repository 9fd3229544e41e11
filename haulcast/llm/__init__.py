"""Preparation of text corpora for language-model training: fingerprints, tokens, chats, de-duplication, filters, mixing."""
