"""DataFrame transformations for each step of exam scoring."""
