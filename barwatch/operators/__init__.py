"""DataFrame-to-DataFrame operators of the scan: universe, prices, signals, screens, news, briefs."""
