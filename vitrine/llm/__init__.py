"""Operators that prepare text for training language models, each usable on its own."""
