"""DataFrame transformations that span rows: ordering, features, sampling, scaling and merging."""
