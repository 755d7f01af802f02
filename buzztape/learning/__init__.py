"""Model training and scoring with Spark ML. Training saves a model and scoring loads it."""
