"""Data preparation: transforms raw listings into the feature table used by models and charts."""
