"""DataFrame-to-DataFrame operators over trajectories, messages and the road network."""
