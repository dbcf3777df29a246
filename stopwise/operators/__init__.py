"""DataFrame transformations for loading feeds and predicting arrivals."""
