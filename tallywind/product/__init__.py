"""Product usage: active users, retention, sessions and usage by plan."""
