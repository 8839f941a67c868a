"""DataFrame operators: cleaning, sampling, features, models, evaluation, episodes."""
