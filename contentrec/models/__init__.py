"""Model training and inference: text classification, topic modelling, document embeddings and click prediction."""
