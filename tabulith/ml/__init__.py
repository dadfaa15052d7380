"""Feature engineering, model training, model selection and evaluation."""
