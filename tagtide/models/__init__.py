"""Machine learning models: tag suggestions, recommendations, forecasts, embeddings and topics."""
