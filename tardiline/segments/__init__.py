"""Trip segments (travel between consecutive observed stops) and the features and priors derived from them."""
