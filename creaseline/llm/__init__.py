"""Text preprocessing for language-model training: corpus filtering, deduplication, tokenization and packing."""
