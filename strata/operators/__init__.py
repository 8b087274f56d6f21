"""Generic DataFrame -> DataFrame building blocks; they know nothing of curricula."""
