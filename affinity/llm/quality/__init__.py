"""Perplexity-based quality classification using a Kneser-Ney model trained on trusted text."""
