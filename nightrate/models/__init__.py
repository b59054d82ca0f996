"""Price model persistence and inference: model inputs, linear models and tree ensembles."""
