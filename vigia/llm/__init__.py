"""Preparation of text corpora for training language models: secrets, duplicates, languages,
mixing, packing, archives and chat formatting, as DataFrame-to-DataFrame functions."""
