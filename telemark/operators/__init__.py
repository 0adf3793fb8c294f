"""DataFrame operators: dictionaries, encoders, metrics, profiles, scorers, fits."""
