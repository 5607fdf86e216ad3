"""Turn a document corpus into training data for language models: filter, deduplicate, score and pack."""
