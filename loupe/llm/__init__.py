"""Preparation of text for language-model training, as Spark jobs."""
