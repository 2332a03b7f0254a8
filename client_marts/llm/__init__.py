"""Text, web-archive and embedding operators for preparing language-model training data."""
