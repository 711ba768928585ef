"""Operators for preparing language-model training data: text, tokens, embeddings and archives."""
