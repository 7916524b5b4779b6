"""Operators for preparing language-model training text: filtering, deduplication,
decontamination, tokenization, archiving and sharding of web-scale documents."""
