"""DataFrame-in, DataFrame-out operators of the cash-flow model."""
