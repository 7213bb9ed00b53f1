"""Tests for the corpus operators. TOKENIZER_DIR must point to the directory of vocabulary files."""
