"""Preparing text for training language models: tokens, chats, packing, duplicates and filters.

Operators take a DataFrame with the columns `doc_id` and `text` (other columns are ignored, so
their names cannot clash) and return one with the columns they name. They never drop, cap or
sample rows unless that is what they are for.
"""
