"""Operators for preparing language-model training data: page text, exact and
near copies, benchmark leaks, quality and toxicity scores, licences, token
counts, packing and vector search. Each works on any DataFrame with an id and
a text (or html, or vector) column."""
