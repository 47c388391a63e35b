"""Preparation of text corpora for training language models: quality rules,
near-duplicate removal, decontamination, secret and personal-data scans, main-text
extraction, mixing and token files."""
