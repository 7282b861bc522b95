"""DataFrame operators: locating events, per-user and per-zone summaries, the social graph,
sampling, data quality, places and graph components."""
