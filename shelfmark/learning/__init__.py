"""Models of ratings, sales and customers. Each uses a holdout set so that its output shows model quality."""
