"""Train and validate an MLlib gradient-boosted tree model that predicts a segment's delay rate."""
