"""Preparing text corpora and conversations for training language models."""
