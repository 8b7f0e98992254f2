"""Preparation of text corpora for language-model training: personal data, quality rules, near and
exact repeats, tokenization, packing and licence notices, each as a job over a documents table."""
