"""Algorithms on the referral graph, where nodes are hosts and edges are weighted by clicks."""
