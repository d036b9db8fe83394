"""Operators that prepare text for training language models.

One module per operation: cleaning, near-duplicate search, passage
deduplication, decontamination, mixing, language identification, licences,
URL filtering, chat formatting, language-model scoring, line quality, token
alignment and importance resampling. ``jobs`` runs them
over whole tables; nothing else in the library depends on this subpackage.
"""
