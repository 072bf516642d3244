"""Operators for preparing text corpora for language-model training, each a Spark job over a
documents, pages or conversations table."""
