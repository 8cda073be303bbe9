"""Schedule performance analysis: aircraft rotations, congestion, connections and slack."""
