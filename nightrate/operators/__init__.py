"""General-purpose DataFrame statistics that stay distributed even when group sizes are heavily skewed."""
