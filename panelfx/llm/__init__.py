"""Operators that prepare text corpora for language-model training: near and
exact duplicate removal, toxicity and quality scores, benchmark
decontamination, tokenization, URL filters and web archives."""
