"""DataFrame operators and the estimators built from them."""
