"""Subscription revenue analytics: MRR movements, retention and plan changes."""
