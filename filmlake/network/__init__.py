"""Graph analytics on the collaboration network of shared credits.

The network is a bipartite graph of people and titles. Linking people directly would need O(n^2) edges for a cast of n.
"""
