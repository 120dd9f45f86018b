"""DataFrame operators: cleaning, profiling, quantiles, splitting, features, evaluation, training, messages."""
