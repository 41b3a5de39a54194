"""Statistical models of prices, availability, rents and hosts, all fitted on the cluster."""
