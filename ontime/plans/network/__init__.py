"""The flight network as a graph of airports."""
