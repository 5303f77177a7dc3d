"""DataFrame operators: RFM, clustering, labels, features, profiles, metrics, sampling."""
