"""Graph analytics on similar-product links."""
