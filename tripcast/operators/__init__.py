"""DataFrame operators: reports, features, models, evaluation, explanation, statistics."""
