"""Preparing text corpora for language-model training: filters, copies, tokens, archives."""
