"""Fleet reliability: outages, tickets, availability and wind."""
