"""DataFrame operators: annual panels, keyed time series, lookups and input audits."""
