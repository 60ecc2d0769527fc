"""Operators that turn raw text into training data: extraction, filtering,
deduplication, decontamination, tokenisation and packing."""
