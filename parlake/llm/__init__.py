"""Operators that prepare a text corpus for training language models, each a Spark job over whole tables."""
