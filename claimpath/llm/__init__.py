"""Text operators for training corpora: packing, language, duplicates, quality and more."""
