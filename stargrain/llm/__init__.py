"""Preparation of training text: filters, de-duplication, mixing, tokens and language models."""
