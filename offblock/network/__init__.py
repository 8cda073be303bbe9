"""Graph analyses of the route network: centrality, reachability and earliest arrivals."""
