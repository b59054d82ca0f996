"""Inference with a saved model: listing and form request scoring, what-if analysis, diagnostics and explanations."""
